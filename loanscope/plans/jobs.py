"""Whole jobs: loading batches, refreshing analysis tables, index files, the model.

Each job reads raw tables, writes its outputs under an output folder and
returns a small DataFrame describing what it wrote. Outputs are either
partitioned tables replaced partition by partition (loads) or versioned
tables replaced whole (everything else), so a job that stops part-way can
simply be run again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.functions.columns import FANNIE, FREDDIE
from loanscope.operators import geography, hpi, parties, survival
from loanscope.operators.conform import batch_of
from loanscope.operators.history import (
    LOAN, fannie_monthly_rows, freddie_monthly_rows, keep_one_row_per_month,
)
from loanscope.plans import warehouse
from loanscope.sources import deliveries, lookups, quality, storage
from loanscope.sources.loan_store import LoanStore
from loanscope.sources.raw import RawTables
from loanscope.session import shared_dir
from loanscope.sources.schemas import SERVICER_REGISTRY

# The batch of loans whose file names no quarter.
UNNAMED_BATCH = "OTHER"
# Monthly rows of one loan, copies included, that a single task may well take.
SMALL_LOAN_ROWS = 100_000


class IndexTables:
    """Combined quarterly series and the lookups derived from them.

    The lookups are small and fixed in size (they grow with the number of
    index series, not with loans), and a job joins them several times, so
    each is computed once and checkpointed to the shared folder on first
    use.
    """

    def __init__(self, quarters: DataFrame):
        self.quarters = quarters
        self.combined = hpi.combined_quarterly_hpi(quarters)
        self._stored: dict[str, DataFrame] = {}

    def _store(self, name: str, build) -> DataFrame:
        if name not in self._stored:
            shared_dir(self.quarters.sparkSession)
            self._stored[name] = build().checkpoint(eager=True)
        return self._stored[name]

    @property
    def state_ids(self) -> DataFrame:
        return self._store("state_ids", lambda: hpi.state_index_ids(self.quarters))

    @property
    def monthly(self) -> DataFrame:
        return self._store("monthly", lambda: hpi.monthly_house_price_index(self.combined))

    @property
    def catalog(self) -> DataFrame:
        return self._store("catalog", lambda: hpi.house_price_index_catalog(self.combined))


def index_tables(raw: RawTables) -> IndexTables:
    """The lookups of ``raw``'s house prices, computed once however many jobs use them."""
    if "index" not in vars(raw):
        raw.index = IndexTables(raw.house_price_quarters)
    return raw.index


# Party registry

def extend_servicer_registry(raw: RawTables, registry_dir: str) -> DataFrame:
    """Merge new party names into the registry and store it as a new version.

    The current registry is the latest stored version, or the given
    ``servicer_registry`` table before the first run. The merged registry is
    written to a new location first; readers switch to it only once the
    write has committed. Without new names nothing is written.
    """
    spark = raw.spark
    stored = storage.read_current(spark, registry_dir, SERVICER_REGISTRY)
    candidates = parties.candidate_party_names(raw.fannie_performance, raw.fannie_acquisition,
                                               raw.freddie_origination)
    if stored is not None and candidates.join(stored, "name", "left_anti").isEmpty():
        return stored
    merged = parties.extend_registry(raw.servicer_registry if stored is None else stored, candidates)
    path = storage.write_new_version(merged, registry_dir)
    return spark.read.schema(SERVICER_REGISTRY).parquet(path)


# Batch loads

def write_quarantine(raw: RawTables, out_dir: str, agency: int) -> dict[str, DataFrame]:
    """Store one agency's offending raw rows with the rules they break, and return them by table.

    Each table is a new version, so rows that have been corrected since are not in it.
    """
    if agency == FANNIE:
        names = ("fannie_acquisition", "fannie_performance")
        rows = quality.offending_rows(raw.fannie_acquisition, raw.fannie_performance,
                                      F.col("reporting_period").isNotNull())
    else:
        names = ("freddie_origination", "freddie_performance")
        rows = quality.offending_rows(raw.freddie_origination, raw.freddie_performance,
                                      quality.freddie_period_is_valid())
    return {name: raw.spark.read.schema(df.schema).parquet(
        storage.write_new_version(df, f"{out_dir}/quarantine/{name}")) for name, df in zip(names, rows)}


def _blocked_batches(raw: RawTables, agency: int) -> list[str]:
    """Batches holding a loan number repeated with differing rows."""
    conflicts = quality.conflicting_duplicates(raw.fannie_acquisition, raw.freddie_origination)
    rows = conflicts.where(F.col("agency_id") == agency).select("batch").distinct().collect()
    return sorted(r["batch"] for r in rows if r["batch"] is not None)


def load_agency(raw: RawTables, out_dir: str, agency: int, replace_all: bool = False) -> DataFrame:
    """Load every batch of one agency into the store of loans under ``out_dir``.

    Steps: quarantine rows that break the key rules; skip batches with conflicting
    duplicate loans; extend the party registry; build loans, monthly observations and
    zero-balance events; and replace the stored rows of all loaded batches at once.
    Other batches keep theirs, unless ``replace_all`` asks for a store of these batches
    alone. Returns one row per loaded batch and table with the rows now stored.
    """
    store = LoanStore(raw.spark, out_dir,
                      months=lambda: raw.fannie_performance.count() + raw.freddie_performance.count())
    write_quarantine(raw, out_dir, agency)
    blocked = _blocked_batches(raw, agency)
    registry = extend_servicer_registry(raw, f"{out_dir}/servicer_registry")
    idx = index_tables(raw)
    if agency == FANNIE:
        orig = raw.fannie_acquisition
        loans = warehouse.fannie_loans_table(orig, raw.fannie_performance, raw.harp_mapping,
                                             registry, idx, raw.market_rates, with_batch=True)
        perf = raw.fannie_performance.where(F.col("reporting_period").isNotNull())
        rows_of = fannie_monthly_rows
        zero = warehouse.fannie_zero_balance_table(orig, perf)
    else:
        orig = raw.freddie_origination
        perf = raw.freddie_performance.where(quality.freddie_period_is_valid())
        rows_of = freddie_monthly_rows
        loans = warehouse.freddie_loans_table(orig, perf, registry, idx, raw.market_rates,
                                              with_batch=True)
        zero = warehouse.freddie_zero_balance_table(orig, perf)
    loan_id = parties.loan_id_column(agency)
    named = F.coalesce("batch", F.lit(UNNAMED_BATCH))
    batches = [r["batch"] for r in orig.select(batch_of().alias("batch")).select(
        named.alias("batch")).distinct().collect() if r["batch"] not in blocked]
    folders = {"loans": store.write(loans.withColumn("batch", named).where(
        F.col("batch").isin(batches)), "loans")}
    stored = store.read(folders["loans"], "loans").select(
        "loan_id", "agency_id", "batch", LOAN, "original_upb")
    perf = perf.where(F.col(LOAN).isNotNull())
    most_rows = _check_loan_ids(stored.select("loan_id", LOAN, F.lit(0).alias("row_count")).unionByName(
        perf.groupBy(LOAN).agg(F.count("*").alias("row_count")).select(loan_id.alias("loan_id"), LOAN, "row_count")))
    # Ids shuffle and sort faster than loan numbers, and the store keeps months by them.
    panel = keep_one_row_per_month(
        rows_of(perf).withColumn("loan_id", loan_id), key="loan_id", partitions=store.buckets,
        small_loans=most_rows <= SMALL_LOAN_ROWS).join(stored, "loan_id", "inner")
    if agency == FREDDIE:
        panel = panel.withColumn("current_upb", F.coalesce("current_upb", "original_upb"))
    folders["monthly_observations"] = store.write(panel, "monthly_observations", in_buckets=True)
    folders["zero_balance_monthly_observations"] = store.write(
        zero.join(stored.drop("original_upb"), LOAN, "inner"), "zero_balance_monthly_observations")
    written = store.commit(agency, folders, None if replace_all else batches)
    return raw.spark.createDataFrame([(p.batch, p.table_name, p.row_count) for p in written],
                                     "batch string, table_name string, row_count bigint")


def _check_loan_ids(loans: DataFrame) -> int:
    """Stop if two loans share an id, as months are joined to their loans by it.

    Returns the largest ``row_count``.
    """
    numbers = loans.groupBy("loan_id").agg(F.min(LOAN).alias("one"), F.max(LOAN).alias("other"),
                                           F.max("row_count").alias("row_count"))
    found = numbers.agg(F.max(F.when(F.col("one") != F.col("other"), F.struct("one", "other"))).alias("clash"),
                        F.max("row_count").alias("row_count")).first()
    if found["clash"]:
        raise ValueError(f"loans {found['clash']['one']} and {found['clash']['other']} have the same id")
    return found["row_count"] or 0


def load_text_delivery(raw: RawTables, out_dir: str) -> DataFrame:
    """Load delivered loan text files on top of the store under ``out_dir``.

    A batch with an origination file among ``loan_file_lines`` is loaded from its files
    alone, by the rules of ``load_agency``, and takes the place of the stored batch. Lines
    that can't be read go to the quarantine with file and line number. Returns the
    state afterwards, one row per agency, batch and table with rows; ``action`` says
    whether the batch was 'added', 'replaced' or 'kept'.
    """
    before = {(p.agency_id, p.batch) for p in LoanStore(raw.spark, out_dir).parts()
              if p.table_name == "loans"}
    files = deliveries.DeliveredFiles(raw)
    storage.write_new_version(files.bad_lines, f"{out_dir}/quarantine/loan_file_lines")
    delivered = set()
    for agency, orig in ((FANNIE, files.fannie_acquisition), (FREDDIE, files.freddie_origination)):
        if not orig.isEmpty():
            delivered |= {(agency, r["batch"]) for r in load_agency(files, out_dir, agency).collect()}
    rows = []
    for p in LoanStore(raw.spark, out_dir).parts():
        key = (p.agency_id, p.batch)
        action = "kept" if key not in delivered else "replaced" if key in before else "added"
        rows.append((*key, p.table_name, p.row_count, action))
    return raw.spark.createDataFrame(
        rows, "agency_id int, batch string, table_name string, row_count bigint, action string")


# Lookup tables

def load_reference_files(raw: RawTables, out_dir: str) -> DataFrame:
    """Store the lookup tables from their delivered text files and report what changed.

    Market rates, the county crosswalk and the quarterly house prices become new
    versions, in which a series whose file was not delivered keeps its present rows. The
    monthly index values and the catalogue are rebuilt from the stored quarters. See
    ``lookups.compare`` for the columns returned, one row per delivered file.
    """
    spark, reports, quarters = raw.spark, [], raw.house_price_quarters
    for name in lookups.delivered_files(raw.reference_file_lines):
        file = lookups.FILES[name]
        rows = lookups.parse_file(raw.reference_file_lines, name)
        if file.kind is None:
            present = raw.table(file.table)
            storage.write_new_version(rows, f"{out_dir}/{file.table}")
        else:
            present = raw.house_price_quarters.where(F.col("kind") == file.kind)
            quarters = quarters.where(F.col("kind") != file.kind).unionByName(rows)
        reports.append(lookups.compare(rows, present, name))
    path = storage.write_new_version(quarters, f"{out_dir}/house_price_quarters")
    build_house_price_index_files(spark.read.schema(quarters.schema).parquet(path),
                                  f"{out_dir}/house_price_index")
    return reduce(DataFrame.unionByName, reports, spark.createDataFrame([], lookups.REPORT))


# Analysis tables

def refresh_analysis_tables(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Store each analysis table as a new version and report its row count.

    ``tables`` maps table names to the DataFrames that compute them. Row
    counts are read back from the stored versions.
    """
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for name, df in tables.items():
        path = storage.write_new_version(df, f"{out_dir}/{name}")
        rows.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


# House price index files

def build_house_price_index_files(quarters: DataFrame, out_dir: str) -> DataFrame:
    """Write the monthly values and the catalogue as headerless pipe-delimited files.

    Both are written as new versions under ``out_dir/values`` and
    ``out_dir/catalog`` (replacing the previous files for readers). Returns
    per series its first and last month and number of months.
    """
    idx = IndexTables(quarters)
    options = {"sep": "|", "header": "false", "dateFormat": "yyyy-MM-dd"}
    values_path = storage.write_new_version(
        idx.monthly.select("hpi_index_id", "date", "hpi"), f"{out_dir}/values", "csv", **options)
    storage.write_new_version(idx.catalog.select("id", "name", "type", "first_date"),
                              f"{out_dir}/catalog", "csv", **options)
    spark = quarters.sparkSession
    written = spark.read.schema("hpi_index_id int, date date, hpi double").options(**options) \
        .csv(values_path)
    return written.groupBy("hpi_index_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("month_count"))


# Hazard model

def fit_default_hazard_model(features: DataFrame, out_dir: str, fraction: float = 0.2,
                             seed: int = 0) -> survival.CoxModel:
    """Sample loan-months, fit the Efron model and store model, summary and curves."""
    spark = features.sparkSession
    sample = survival.sample_loan_months(features, fraction, seed)
    model = survival.cox_fit(sample, ties="efron")
    storage.write_new_version(model.coefficients(spark).join(model.covariance(spark), "term"),
                              f"{out_dir}/model")
    storage.write_new_version(model.summary(spark), f"{out_dir}/summary")
    curves = survival.hazard_curves(model, survival.covariate_ranges(sample))
    storage.write_new_version(curves, f"{out_dir}/curves")
    return model


# Whole report

def default_risk_report(sections: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write every report section as JSON records and return them stacked.

    Each section becomes a folder of JSON lines (NULL fields omitted,
    numbers rounded to 4 places); the result has one row per record with
    its section name.
    """
    spark = next(iter(sections.values())).sparkSession
    out = []
    for name, df in sections.items():
        records = geography.to_json_records(df)
        path = storage.write_new_version(records, f"{out_dir}/{name}", "text")
        out.append(spark.read.text(path).select(F.lit(name).alias("section"),
                                                F.col("value").alias("record")))
    return reduce(DataFrame.unionByName, out)
