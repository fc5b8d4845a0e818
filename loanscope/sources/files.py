"""Readers for the published delimited file layouts.

The agencies publish headerless, pipe-delimited text; market rates and the
county crosswalk come as CSV with a header; house price indexes as
tab-delimited quarterly files. Each reader applies an explicit schema (no
inference) and fails fast on malformed rows, so a bad file stops the load
instead of turning into NULLs. Raw text such as ``MM/YYYY`` months stays
text; conforming happens downstream.

Every origination reader adds ``source_file``: the file's path relative to
the folder the batches were found in, which carries the batch name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanscope.sources import schemas

PIPE = {"sep": "|", "header": "false", "mode": "FAILFAST", "quote": "\u0000",
        "nullValue": "", "emptyValue": ""}


def _without(schema: StructType, *names: str) -> StructType:
    return StructType([f for f in schema.fields if f.name not in names])


FANNIE_ACQUISITION_FILE = _without(schemas.FANNIE_ACQUISITION, "source_file")
FANNIE_PERFORMANCE_FILE = schemas.FANNIE_PERFORMANCE
FREDDIE_ORIGINATION_FILE = _without(schemas.FREDDIE_ORIGINATION, "source_file",
                                    "pre_harp_loan_sequence_number")
FREDDIE_HARP_ORIGINATION_FILE = _without(schemas.FREDDIE_ORIGINATION, "source_file")
FREDDIE_PERFORMANCE_FILE = schemas.FREDDIE_PERFORMANCE


def _read_pipe(spark: SparkSession, paths, schema: StructType, **options) -> DataFrame:
    reader = spark.read.schema(schema).options(**PIPE)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.csv(paths if isinstance(paths, list) else [paths])


def _with_source(df: DataFrame, root: str | None) -> DataFrame:
    path = F.col("_metadata.file_path")
    if root:
        prefix = root.rstrip("/") + "/"
        path = F.regexp_replace(path, r"^(file:)?/*" + prefix.lstrip("/").replace(".", r"\."), "")
    return df.withColumn("source_file", path)


def read_fannie_acquisition(spark: SparkSession, paths, root: str | None = None) -> DataFrame:
    """Fannie acquisition files: 25 pipe-delimited columns; empty is NULL."""
    return _with_source(_read_pipe(spark, paths, FANNIE_ACQUISITION_FILE), root)


def read_fannie_performance(spark: SparkSession, paths) -> DataFrame:
    """Fannie performance files: 31 columns, dates as month/day/year."""
    return _read_pipe(spark, paths, FANNIE_PERFORMANCE_FILE, dateFormat="MM/dd/yyyy")


def read_freddie_origination(spark: SparkSession, paths, harp: bool = False,
                             root: str | None = None) -> DataFrame:
    """Freddie origination files: 26 columns, or 27 in the HARP file.

    Regular files lack the pre-HARP loan number, which is NULL for them.
    """
    schema = FREDDIE_HARP_ORIGINATION_FILE if harp else FREDDIE_ORIGINATION_FILE
    df = _read_pipe(spark, paths, schema, ignoreTrailingWhiteSpace="false",
                    ignoreLeadingWhiteSpace="false")
    if not harp:
        df = df.withColumn("pre_harp_loan_sequence_number", F.lit(None).cast("string"))
    df = _with_source(df, root)
    return df.select(*[f.name for f in schemas.FREDDIE_ORIGINATION.fields])


def read_freddie_performance(spark: SparkSession, paths) -> DataFrame:
    """Freddie monthly files: 23 columns; the period stays ``YYYYMM`` text."""
    return _read_pipe(spark, paths, FREDDIE_PERFORMANCE_FILE, ignoreTrailingWhiteSpace="false",
                      ignoreLeadingWhiteSpace="false")


def read_harp_mapping(spark: SparkSession, path: str | None) -> DataFrame:
    """The optional old-to-new loan number mapping (CSV, no header)."""
    if path is None:
        return spark.createDataFrame([], schemas.HARP_MAPPING)
    return (spark.read.schema(schemas.HARP_MAPPING).option("header", "false")
            .option("mode", "FAILFAST").csv(path))


def read_mortgage_rates(spark: SparkSession, path: str) -> DataFrame:
    """Monthly market rates CSV with a header row."""
    return (spark.read.schema(schemas.MARKET_RATES).option("header", "true")
            .option("mode", "FAILFAST").option("dateFormat", "yyyy-MM-dd").csv(path))


HPI_CODES = StructType.fromJson({"type": "struct", "fields": [
    {"name": "id", "type": "integer", "nullable": True, "metadata": {}},
    {"name": "name", "type": "string", "nullable": True, "metadata": {}},
    {"name": "type", "type": "string", "nullable": True, "metadata": {}},
    {"name": "first_date", "type": "date", "nullable": True, "metadata": {}}]})
HPI_VALUES = StructType.fromJson({"type": "struct", "fields": [
    {"name": "hpi_index_id", "type": "integer", "nullable": True, "metadata": {}},
    {"name": "date", "type": "date", "nullable": True, "metadata": {}},
    {"name": "hpi", "type": "double", "nullable": True, "metadata": {}}]})


def read_hpi_tables(spark: SparkSession, codes_path: str, values_path: str):
    """The index catalogue and monthly values, pipe-delimited without header."""
    opts = {**PIPE, "dateFormat": "yyyy-MM-dd"}
    codes = spark.read.schema(HPI_CODES).options(**opts).csv(codes_path)
    values = spark.read.schema(HPI_VALUES).options(**opts).csv(values_path)
    return codes, values


def read_county_crosswalk(spark: SparkSession, path: str) -> DataFrame:
    """County-to-metro crosswalk CSV with a header row."""
    return (spark.read.schema(schemas.COUNTY_CROSSWALK).option("header", "true")
            .option("mode", "FAILFAST").csv(path))


# Quarterly house price layouts: column order of each published file.
QUARTERLY_LAYOUTS = {
    "national": ("division:string, year:int, qtr:int, index_po_not_seasonally_adjusted:double", True),
    "state": ("state:string, yr:int, qtr:int, index_nsa:double", True),
    "metro_purchase_only": ("cbsa:string, metro_name:string, yr:int, qtr:int, index_nsa:double", True),
    "metro_all_transactions": ("metro_name:string, cbsa:string, yr:int, qtr:int, index_nsa:double, "
                               "change:string", False),
}


def read_quarterly_hpi(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """One quarterly index layout in the shared (kind, area, area_name, yr, qtr, index_nsa) form.

    Tab-delimited; the all-transactions metro file has no header and prints
    ``-`` for a missing value.
    """
    spec, header = QUARTERLY_LAYOUTS[kind]
    ddl = ", ".join(f"{n.strip()} {t}" for n, t in (c.split(":") for c in spec.split(",")))
    df = (spark.read.schema(ddl).option("sep", "\t").option("header", str(header).lower())
          .option("nullValue", "-").option("mode", "FAILFAST").csv(path))
    if kind == "national":
        out = df.select(F.col("division").alias("area"), F.lit(None).cast("string").alias("area_name"),
                        F.col("year").alias("yr"), "qtr",
                        F.col("index_po_not_seasonally_adjusted").alias("index_nsa"))
    elif kind == "state":
        out = df.select(F.col("state").alias("area"), F.lit(None).cast("string").alias("area_name"),
                        "yr", "qtr", "index_nsa")
    else:
        out = df.select(F.col("cbsa").alias("area"), F.col("metro_name").alias("area_name"),
                        "yr", "qtr", "index_nsa")
    return out.select(F.lit(kind).alias("kind"), "*")


def scan_batches(spark: SparkSession, root: str, agency: str, kind: str) -> DataFrame:
    """All quarters (and the HARP file, if present) of one agency and file kind.

    ``agency`` is ``fannie`` or ``freddie``; ``kind`` is ``origination`` or
    ``performance``. Files are found by the agencies' folder and file naming;
    the batch comes from the path (see ``conform.batch_of``).
    """
    from loanscope.sources import storage

    base = root.rstrip("/")
    if agency == "fannie":
        name = "Acquisition" if kind == "origination" else "Performance"
        regular = f"{base}/fannie/*Q[1-4]/{name}_*Q[1-4].txt"
        harp = f"{base}/fannie/HARP_Files/{name}_HARP.txt"
        read = (lambda p: read_fannie_acquisition(spark, p, root)) if kind == "origination" \
            else (lambda p: read_fannie_performance(spark, p))
        parts = [read(regular)]
        if storage.exists(spark, harp):
            parts.append(read(harp))
    else:
        suffix = "" if kind == "origination" else "time_"
        regular = f"{base}/freddie/historical_data1_Q[1-4]*/historical_data1_{suffix}Q[1-4]*.txt"
        harp_name = "harp_historical_data1" + ("" if kind == "origination" else "_time")
        harp = f"{base}/freddie/harp_historical_data1/{harp_name}.txt"
        if kind == "origination":
            parts = [read_freddie_origination(spark, regular, root=root)]
            if storage.exists(spark, harp):
                parts.append(read_freddie_origination(spark, harp, harp=True, root=root))
        else:
            parts = [read_freddie_performance(spark, regular)]
            if storage.exists(spark, harp):
                parts.append(read_freddie_performance(spark, harp))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
