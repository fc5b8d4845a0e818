"""Loan text files delivered as a table of lines, and how they compare with the raw tables.

Every line is split and typed by the published layout of its file. A line with a
wrong number of fields, or with a value that its column can't hold, is bad.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, StringType, StructType

from loanscope.operators.conform import batch_of, is_harp_file
from loanscope.operators.history import LOAN
from loanscope.session import materialize
from loanscope.sources.raw import RawTables
from loanscope.sources.schemas import RAW_SCHEMAS

LOAN_FILE_TABLES = ("fannie_acquisition", "fannie_performance", "freddie_origination",
                    "freddie_performance", "harp_mapping")
ORIGINATIONS = {"fannie_performance": "fannie_acquisition",
                "freddie_performance": "freddie_origination"}


def table_of(source_file: str = "source_file") -> Column:
    """The raw table whose layout a delivered loan file follows, by its path."""
    path = F.col(source_file)
    return (F.when(path.contains("Loan_Mapping"), "harp_mapping")
            .when(path.startswith("fannie/"), F.when(path.contains("Performance"), "fannie_performance")
                  .otherwise("fannie_acquisition"))
            .when(path.contains("_time"), "freddie_performance").otherwise("freddie_origination"))


def folder_of(source_file: str = "source_file") -> Column:
    return F.regexp_replace(source_file, "[^/]*$", "")


def _layout(table: str) -> StructType:
    return StructType([f for f in RAW_SCHEMAS[table].fields if f.name != "source_file"])


def _typed(text: Column, kind) -> Column:
    """``text`` as a value of type ``kind``, NULL if that can't hold it."""
    if isinstance(kind, StringType):
        return text
    if isinstance(kind, DateType):
        return F.try_to_timestamp(text, F.lit("MM/dd/yyyy")).cast("date")
    value = text.try_cast(kind)
    if isinstance(kind, DecimalType):  # no digits may be lost
        return F.when(text.try_cast("decimal(38,12)") == value, value)
    return value


def parse_lines(lines: DataFrame, table: str) -> DataFrame:
    """The lines of ``table``'s files as typed columns.

    Returns ``source_file``, ``line_number``, ``line``, ``bad`` and the table's columns.
    Freddie's regular origination files end before the pre-HARP loan number.
    """
    fields = _layout(table).fields
    expected = F.lit(len(fields))
    if table == "freddie_origination":
        expected = expected - (~is_harp_file("source_file")).cast("int")
    split = lines.where(table_of() == table).withColumn(
        "_fields", F.split("line", "," if table == "harp_mapping" else r"\|"))
    texts = [F.nullif(F.get("_fields", F.lit(i)), F.lit("")) for i in range(len(fields))]
    values = [_typed(text, f.dataType) for text, f in zip(texts, fields)]
    lost = reduce(Column.__or__, (text.isNotNull() & value.isNull()
                                  for text, value in zip(texts, values)))
    return split.select("source_file", "line_number", "line",
                        ((F.size("_fields") != expected) | lost).alias("bad"),
                        *(value.alias(f.name) for value, f in zip(values, fields)))


class DeliveredFiles(RawTables):
    """The loan tables that delivered text files hold, read in place of those of ``raw``.

    Lines repeated in a batch count once. Monthly lines count only for loans in the
    origination file of their own batch. The pre-HARP links are those of the delivered
    mapping file, if there is one. Lookup tables are those of ``raw``.
    """

    def __init__(self, raw: RawTables):
        super().__init__(raw.spark, raw.root)
        self.house_price_quarters, self.market_rates = raw.house_price_quarters, raw.market_rates
        self.servicer_registry = raw.servicer_registry
        lines = {table: materialize(parse_lines(raw.loan_file_lines, table)) for table in LOAN_FILE_TABLES}
        self.bad_lines = reduce(DataFrame.unionByName, (
            parsed.where("bad").select("source_file", "line_number", "line") for parsed in lines.values()))

        def rows(table: str) -> DataFrame:
            return lines[table].where("not bad").drop("line_number", "line", "bad").distinct()

        def months(table: str) -> DataFrame:
            own = rows(ORIGINATIONS[table]).select(LOAN, batch_of().alias("_batch")).distinct()
            found = rows(table).withColumn("_batch", batch_of()).join(own, [LOAN, "_batch"], "left_semi")
            return found.select(*_layout(table).names)

        def loans(table: str) -> DataFrame:
            return rows(table).select(*RAW_SCHEMAS[table].names)

        self.fannie_acquisition, self.freddie_origination = (
            loans("fannie_acquisition"), loans("freddie_origination"))
        self.fannie_performance, self.freddie_performance = (
            months("fannie_performance"), months("freddie_performance"))
        mapping = rows("harp_mapping").drop("source_file").distinct()
        self.harp_mapping = raw.harp_mapping if mapping.isEmpty() else mapping


def _stored_rows(t: RawTables, table: str, files: DataFrame) -> DataFrame:
    """The rows of ``table`` that each of ``files`` should hold, with ``source_file``."""
    rows = t.table(table)
    if table == "harp_mapping":
        # Every mapping file should hold the whole mapping; their names are a short list.
        names = [r["source_file"] for r in files.collect()]
        return rows.withColumn("source_file", F.explode(F.lit(names).cast("array<string>")))
    if table not in ORIGINATIONS:
        return rows.join(files, "source_file")
    folders = files.withColumn("_folder", folder_of())
    loans = t.table(ORIGINATIONS[table]).select(LOAN, folder_of().alias("_folder")).distinct()
    return rows.join(loans.join(folders, "_folder").select(LOAN, "source_file"), LOAN)


def raw_file_round_trip(t: RawTables) -> DataFrame:
    """Per delivered loan file, how its lines match the rows of the raw table.

    A good line is paired with a row that equals it in every column, each row once.
    Empty text is NULL on both sides.
    """
    out = []
    for table in LOAN_FILE_TABLES:
        names = _layout(table).names
        parsed = parse_lines(t.loan_file_lines, table)
        counts = parsed.groupBy("source_file").agg(
            F.count("*").alias("line_count"), F.count_if("bad").alias("bad_lines"))
        rows = _stored_rows(t, table, counts.select("source_file")).select("source_file", *(
            F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, StringType)
            else F.col(f.name) for f in _layout(table).fields))
        pairs = parsed.where(~F.col("bad")).select("source_file", *names, F.lit(1).alias("_line")).unionByName(
            rows.withColumn("_line", F.lit(0))).groupBy("source_file", *names).agg(
            F.sum("_line").alias("lines"), F.sum(1 - F.col("_line")).alias("rows"))
        both = F.least("lines", "rows")
        matched = pairs.groupBy("source_file").agg(
            F.sum("rows").alias("table_rows"), F.sum(both).alias("matching_rows"),
            F.sum(F.col("lines") - both).alias("file_only"),
            F.sum(F.col("rows") - both).alias("table_only"))
        out.append(counts.join(matched, "source_file", "left").na.fill(0).select(
            "source_file", F.lit(table).alias("table_name"), "line_count", "bad_lines",
            "table_rows", "matching_rows", "file_only", "table_only"))
    return reduce(DataFrame.unionByName, out)
