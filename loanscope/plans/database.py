"""The whole loan database: stored lookups, loans and months, open to SQL by name.

The analysis tables are computed from what is stored: months are joined to their
loans through the view ``loan_monthly``, whose two tables lie in the same buckets, so
neither is shuffled for it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.functions.columns import FANNIE, FREDDIE, register_sql_functions
from loanscope.operators import enrich, geography
from loanscope.operators.conform import LOAN_ATTRIBUTE_COLUMNS
from loanscope.plans import jobs, reports
from loanscope.session import bounded_broadcast, materialize
from loanscope.sources import lookups, storage
from loanscope.sources.loan_store import LoanStore, quoted
from loanscope.sources.raw import RawTables
from loanscope.sources.schemas import FACT_TABLES

# Raw tables that are stored as they are, by their name in the database.
PLAIN_LOOKUPS = {"fannie_harp_mapping": "harp_mapping", "mortgage_rates": "market_rates",
                 "raw_msa_county_mappings": "county_crosswalk"}
AGENCY_NAMES = {FANNIE: "Fannie Mae", FREDDIE: "Freddie Mac"}

# Columns that a month has of its own; the rest of loan_monthly comes from its loan.
_MONTH_COLUMNS = {c.split()[0] for c in FACT_TABLES["monthly_observations"].split(", ")}
LOAN_MONTHLY = f"""
    SELECT m.*, {', '.join(f'l.{c.split()[0]}' for c in FACT_TABLES['loans'].split(', ')
                           if c.split()[0] not in _MONTH_COLUMNS)},
           coalesce(m.current_upb, l.original_upb) AS current_weight,
           coalesce(m.previous_upb, l.original_upb) AS previous_weight
    FROM {{database}}.monthly_observations m JOIN {{database}}.loans l ON m.loan_id = l.loan_id"""


def register_table(spark: SparkSession, database: str, name: str, path: str) -> None:
    """Open a stored Parquet folder to SQL as ``database.name``, in place of an earlier one."""
    spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
    spark.sql(f"CREATE TABLE {database}.{name} USING parquet LOCATION {quoted(path)}")


def open_database(spark: SparkSession, out_dir: str) -> str:
    """Open everything stored under ``out_dir`` to SQL, and return the database's name.

    A session finds what earlier ones have stored. The database becomes the current one,
    so its tables answer to their plain names.
    """
    register_sql_functions(spark)
    database = LoanStore(spark, out_dir).register()
    spark.sql(f"CREATE OR REPLACE VIEW {database}.loan_monthly AS {LOAN_MONTHLY.format(database=database)}")
    for folder in ("lookups", "analysis"):
        for name in storage.list_names(spark, f"{out_dir}/{folder}"):
            path = storage.current_version_path(spark, f"{out_dir}/{folder}/{name}")
            if path:
                register_table(spark, database, name, path)
    servicers = storage.current_version_path(spark, f"{out_dir}/servicer_registry")
    if servicers:
        register_table(spark, database, "servicers", servicers)
    spark.catalog.setCurrentDatabase(database)
    return database


def store_lookups(raw: RawTables, out_dir: str) -> RawTables:
    """Store the lookup tables, and return ``raw`` with the stored ones in their place."""
    spark, stored = raw.spark, RawTables(raw.spark, raw.root)
    vars(stored).update(vars(raw))

    def store(name: str, rows: DataFrame) -> DataFrame:
        return spark.read.schema(rows.schema).parquet(
            storage.write_new_version(rows, f"{out_dir}/lookups/{name}"))

    for name, table in PLAIN_LOOKUPS.items():
        setattr(stored, table, store(name, getattr(raw, table)))
    index = stored.index = jobs.index_tables(raw)
    store("hpi_indexes", index.catalog)
    store("hpi_values", index.monthly)
    store("agencies", spark.createDataFrame(list(AGENCY_NAMES.items()), "id int, name string"))
    return stored


def analysis_tables(spark: SparkSession, database: str, bucket_dates, hazard_dates, bucketed_dates,
                    vintages) -> dict[str, DataFrame]:
    """The nine analysis tables by name, computed from the database's stored tables.

    Vintages and dates are those of the queries of the same names.
    """
    def table(name: str) -> DataFrame:
        return spark.table(f"{database}.{name}")

    names = bounded_broadcast(table("servicers")).select(
        F.col("id").alias("seller_id"), F.col("name").alias("seller_name"))
    loans = table("loans").join(names, "seller_id", "left").select(*LOAN_ATTRIBUTE_COLUMNS)
    months, crosswalk = table("loan_monthly"), table("raw_msa_county_mappings")
    at_risk = reports.at_risk_loan_months(
        months.where(F.col("date").between(*bucketed_dates)), table("hpi_values"), vintages)
    return {
        "default_rates_by_vintage": reports.default_rates_by_vintage(loans),
        "monthly_default_rates_by_bucket": reports.monthly_default_rates_by_bucket(
            months.where(F.col("date").between(*bucket_dates))),
        "loan_level_default_rates": reports.loan_level_default_rates(
            at_risk.where(F.col("date").between(*hazard_dates))),
        "bucketed_default_rates": reports.bucketed_default_rates(at_risk),
        "defaults_by_seller": reports.defaults_by_seller(loans, vintages),
        "defaults_by_state": reports.defaults_by_state(loans, vintages),
        "defaults_by_msa": reports.defaults_by_msa(loans, vintages),
        "msa_names": geography.msa_names(crosswalk),
        "msa_county_mapping": geography.msa_county_mapping(crosswalk),
    }


def build_loan_database(raw: RawTables, out_dir: str, **report_options) -> DataFrame:
    """Load lookups and both agencies, build the analysis tables, and open everything to SQL.

    ``report_options`` go to ``analysis_tables``. Returns one row per object of the
    database with the number of rows that SQL finds in it.
    """
    spark = raw.spark
    stored = store_lookups(raw, out_dir)
    for agency in (FANNIE, FREDDIE):
        jobs.load_agency(stored, out_dir, agency, replace_all=True)
    tables = analysis_tables(spark, open_database(spark, out_dir), **report_options)
    jobs.refresh_analysis_tables(tables, f"{out_dir}/analysis")
    database = open_database(spark, out_dir)
    return spark.createDataFrame(
        [(t.name, "view" if t.tableType == "VIEW" else "table", spark.table(f"{database}.{t.name}").count())
         for t in spark.catalog.listTables(database) if not t.isTemporary],
        "object_name string, kind string, row_count bigint")


# What a loan takes from house prices and market rates, and the analysis tables that use it.
LOOKED_UP = ["hpi_index_id", "hpi_at_origination", "sato"]
PRICED_TABLES = ("loan_level_default_rates", "bucketed_default_rates")


def _differs(a: Column, b: Column) -> Column:
    """Whether two numbers differ by more than rounding; NULL equals NULL."""
    apart = F.abs(a - b).cast("double") > 1e-9 * F.greatest(F.abs(a), F.abs(b)).cast("double")
    return F.coalesce(apart, a.isNull() != b.isNull())


def apply_revised_lookups(raw: RawTables, out_dir: str, **report_options) -> DataFrame:
    """Bring stored loans in line with delivered market rates and house price files.

    The lookups under ``out_dir`` are replaced, and with them what loans have looked up
    there. Only batches in which that changes a loan are written again. The analysis
    tables that use house prices or rates are rebuilt. Returns per agency and batch how many
    loans have another index, index value or spread than ``raw``'s own lookups give.
    """
    spark, revised = raw.spark, RawTables(raw.spark, raw.root)
    revised.market_rates, revised.house_price_quarters = lookups.revised(
        raw.reference_file_lines, raw.market_rates, raw.house_price_quarters)
    revised = store_lookups(revised, out_dir)
    loans = spark.table(f"{open_database(spark, out_dir)}.loans")
    for source, mark in ((None, "_stored"), (raw, "_given"), (revised, "")):
        if source is not None:
            index = jobs.index_tables(source)
            loans = enrich.enrich_loans(loans, index.catalog, index.state_ids, index.monthly, source.market_rates)
        if mark:
            loans = loans.withColumnsRenamed({c: c + mark for c in LOOKED_UP})
    loans = materialize(loans)
    changed = [F.count_if(_differs(F.col(c), F.col(f"{c}_given"))).alias(name) for c, name in zip(
        LOOKED_UP, ("index_changed", "hpi_changed", "sato_changed"))]
    stale = reduce(Column.__or__, (_differs(F.col(c), F.col(f"{c}_stored")) for c in LOOKED_UP))
    report = materialize(loans.groupBy("agency_id", "batch").agg(
        F.count("*").alias("loan_count"), *changed, F.count_if(stale).alias("stale")))
    store = LoanStore(spark, out_dir)
    for agency in (FANNIE, FREDDIE):
        batches = [r["batch"] for r in report.where((F.col("agency_id") == agency) & (F.col("stale") > 0)).collect()]
        if batches:
            own = loans.where((F.col("agency_id") == agency) & F.col("batch").isin(batches))
            store.commit(agency, {"loans": store.write(own, "loans")}, batches)
    tables = analysis_tables(spark, open_database(spark, out_dir), **report_options)
    jobs.refresh_analysis_tables({name: tables[name] for name in PRICED_TABLES}, f"{out_dir}/analysis")
    open_database(spark, out_dir)
    return report.drop("stale")
