"""Lookup tables delivered as text files, and how they differ from the present tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.sources.schemas import HOUSE_PRICE_QUARTERS, RAW_SCHEMAS


class LookupFile(NamedTuple):
    """A published layout: its columns in order and those that identify a row."""

    table: str
    columns: tuple[str, ...]
    key: tuple[str, ...]
    header: str | None = None  # first field of the header line
    kind: str | None = None  # the series of house_price_quarters in the file


def _rows_of(table: str, *key: str) -> LookupFile:
    names = tuple(RAW_SCHEMAS[table].names)
    return LookupFile(table, names, key, names[0])


def _index(kind: str, header: str | None, *places: str) -> LookupFile:
    return LookupFile("house_price_quarters", (*places, "yr", "qtr", "index_nsa"),
                      ("area", "yr", "qtr"), header, kind)


FILES = {
    "pmms.csv": _rows_of("market_rates", "month"),
    "msa_county_mapping.csv": _rows_of("county_crosswalk", "state_fips", "county_fips"),
    "HPI_PO_us_and_census.txt": _index("national", "division", "area"),
    "HPI_PO_state.txt": _index("state", "state", "area"),
    "HPI_PO_metro.txt": _index("metro_purchase_only", "cbsa", "area", "area_name"),
    "HPI_AT_metro.txt": _index("metro_all_transactions", None, "area_name", "area"),
}
REPORT = ("source_file string, table_name string, row_count bigint, added_count bigint, "
          "removed_count bigint, changed_count bigint")


def delivered_files(lines: DataFrame) -> list[str]:
    """Names of the known lookup files that ``lines`` holds."""
    found = lines.where(F.col("source_file").isin(*FILES)).select("source_file").distinct()
    return sorted(r["source_file"] for r in found.collect())


def parse_file(lines: DataFrame, name: str) -> DataFrame:
    """The data lines of one file as typed rows of its table.

    An empty field is NULL, in index files also ``-``. A value that its column can't
    hold is an error, as a lookup table must be whole.
    """
    file = FILES[name]
    schema = RAW_SCHEMAS[file.table]
    lines = lines.where(F.col("source_file") == name)
    separator = "," if file.kind is None else "\t"
    if file.header:
        lines = lines.where(F.substring_index("line", separator, 1) != file.header)
    if file.kind is None:
        ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
        return lines.select(F.from_csv("line", ddl, {
            "mode": "FAILFAST", "escape": '"', "dateFormat": "yyyy-MM-dd"}).alias("row")).select("row.*")
    fields = F.split("line", separator)
    texts = {c: F.when(~F.get(fields, F.lit(i)).isin("", "-"), F.get(fields, F.lit(i)))
             for i, c in enumerate(file.columns)} | {"kind": F.lit(file.kind)}
    return lines.select(*(texts.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                          for f in HOUSE_PRICE_QUARTERS))


def revised(lines: DataFrame, rates: DataFrame, quarters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Market rates and quarterly indexes after the delivered files have replaced theirs whole."""
    for name in delivered_files(lines):
        file = FILES[name]
        if file.table == "market_rates":
            rates = parse_file(lines, name)
        elif file.kind:
            quarters = quarters.where(F.col("kind") != file.kind).unionByName(parse_file(lines, name))
    return rates, quarters


def compare(rows: DataFrame, present: DataFrame, name: str) -> DataFrame:
    """One row of counts: the file's rows, and the keys added, removed and changed.

    Only columns that the file has are compared; NULL equals NULL.
    """
    file = FILES[name]
    values = F.struct(*(c for c in file.columns if c not in file.key)).alias("value")
    both = rows.select(*file.key, values, F.lit(1).alias("new")).unionByName(
        present.select(*file.key, values, F.lit(0).alias("new")))
    keys = both.groupBy(*file.key).agg(
        F.sum("new").alias("rows"), F.min("new").alias("least"), F.max("new").alias("most"),
        (~F.min("value").eqNullSafe(F.max("value"))).alias("differs"))
    return keys.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
        F.count_if(F.col("least") == 1).alias("added_count"),
        F.count_if(F.col("most") == 0).alias("removed_count"),
        F.count_if((F.col("least") < F.col("most")) & F.col("differs")).alias("changed_count"),
    ).select(F.lit(name).alias("source_file"), F.lit(file.table).alias("table_name"), "*")
