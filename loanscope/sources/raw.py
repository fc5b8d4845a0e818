"""Reader for a folder of raw tables, one Parquet table per name."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from loanscope.sources.schemas import RAW_SCHEMAS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` under ``root`` with its explicit schema."""
    schema = RAW_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")


class RawTables:
    """Lazily opened raw tables of one data folder.

    Each attribute is a DataFrame over ``<root>/<name>.parquet``. Nothing is
    read until an action runs, so unused tables cost nothing and Catalyst
    prunes the columns each query does not use.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def fannie_acquisition(self) -> DataFrame:
        return self.table("fannie_acquisition")

    @cached_property
    def fannie_performance(self) -> DataFrame:
        return self.table("fannie_performance")

    @cached_property
    def freddie_origination(self) -> DataFrame:
        return self.table("freddie_origination")

    @cached_property
    def freddie_performance(self) -> DataFrame:
        return self.table("freddie_performance")

    @cached_property
    def harp_mapping(self) -> DataFrame:
        return self.table("harp_mapping")

    @cached_property
    def market_rates(self) -> DataFrame:
        return self.table("market_rates")

    @cached_property
    def house_price_quarters(self) -> DataFrame:
        return self.table("house_price_quarters")

    @cached_property
    def county_crosswalk(self) -> DataFrame:
        return self.table("county_crosswalk")

    @cached_property
    def servicer_registry(self) -> DataFrame:
        return self.table("servicer_registry")

    @cached_property
    def loan_file_lines(self) -> DataFrame:
        return self.table("loan_file_lines")

    @cached_property
    def reference_file_lines(self) -> DataFrame:
        return self.table("reference_file_lines")
