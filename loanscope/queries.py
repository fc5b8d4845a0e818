"""Named queries: each reads the raw tables under a folder and returns a DataFrame.

Every function takes ``(spark, root)`` where ``root`` is a folder holding
the raw Parquet tables (``fannie_acquisition.parquet`` and so on). They
compose the library's operators over the whole tables; nothing is
sampled or capped unless sampling is the query's purpose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.functions.columns import register_sql_functions
from loanscope.operators import conform, enrich, geography, history, hpi, parties, survival
from loanscope.plans import database, jobs, warehouse
from loanscope.plans import loans as loan_plans
from loanscope.plans import reports
from loanscope.session import materialize, shared_dir, tune
from loanscope.sources import deliveries, storage
from loanscope.sources.raw import RawTables

# Report windows, as the analysis has always used them.
BUCKET_REPORT_DATES = ("2006-01-01", "2013-12-01")
HAZARD_DATES = ("2009-01-01", "2010-12-01")
BUCKETED_DATES = ("2009-01-01", "2011-12-01")
CRISIS_VINTAGES = (2005, 2006, 2007)


def _raw(spark: SparkSession, root: str) -> RawTables:
    register_sql_functions(tune(spark, measured_broadcasts=True))
    return RawTables(spark, root)


def _loans(t: RawTables) -> DataFrame:
    return loan_plans.unified_loan_attributes(
        t.fannie_acquisition, t.fannie_performance, t.freddie_origination, t.freddie_performance)


# Loan terms and histories

def fannie_loan_terms(spark: SparkSession, root: str) -> DataFrame:
    return conform.fannie_loan_terms(_raw(spark, root).fannie_acquisition)


def freddie_loan_terms(spark: SparkSession, root: str) -> DataFrame:
    return conform.freddie_loan_terms(_raw(spark, root).freddie_origination)


def first_serious_delinquency(spark: SparkSession, root: str) -> DataFrame:
    t = _raw(spark, root)
    return history.first_serious_delinquency(t.fannie_performance, t.freddie_performance)


def latest_msa_per_loan(spark: SparkSession, root: str) -> DataFrame:
    return history.latest_msa(_raw(spark, root).fannie_performance)


def original_servicer_per_loan(spark: SparkSession, root: str) -> DataFrame:
    return history.original_servicer(_raw(spark, root).fannie_performance)


def zero_balance_events(spark: SparkSession, root: str) -> DataFrame:
    t = _raw(spark, root)
    return history.zero_balance_events(t.fannie_performance, t.freddie_performance)


def loan_outcomes(spark: SparkSession, root: str) -> DataFrame:
    t = _raw(spark, root)
    return loan_plans.loan_outcomes(t.fannie_acquisition, t.fannie_performance,
                                    t.freddie_origination, t.freddie_performance)


def unified_loan_attributes(spark: SparkSession, root: str) -> DataFrame:
    return _loans(_raw(spark, root))


def fannie_monthly_panel(spark: SparkSession, root: str) -> DataFrame:
    t = _raw(spark, root)
    return loan_plans.fannie_monthly_panel(t.fannie_acquisition, t.fannie_performance)


def freddie_monthly_panel(spark: SparkSession, root: str) -> DataFrame:
    t = _raw(spark, root)
    return loan_plans.freddie_monthly_panel(t.freddie_origination, t.freddie_performance)


def loan_month_weights(spark: SparkSession, root: str) -> DataFrame:
    t = _raw(spark, root)
    return loan_plans.loan_month_weights(t.fannie_acquisition, t.fannie_performance,
                                         t.freddie_origination, t.freddie_performance)


# House price indexes

def state_index_ids(spark: SparkSession, root: str) -> DataFrame:
    return hpi.state_index_ids(_raw(spark, root).house_price_quarters)


def combined_quarterly_hpi(spark: SparkSession, root: str) -> DataFrame:
    return hpi.combined_quarterly_hpi(_raw(spark, root).house_price_quarters)


def monthly_house_price_index(spark: SparkSession, root: str) -> DataFrame:
    t = _raw(spark, root)
    return hpi.monthly_house_price_index(hpi.combined_quarterly_hpi(t.house_price_quarters))


def house_price_index_catalog(spark: SparkSession, root: str) -> DataFrame:
    t = _raw(spark, root)
    return hpi.house_price_index_catalog(hpi.combined_quarterly_hpi(t.house_price_quarters))


def _enriched_loans(t: RawTables, idx: jobs.IndexTables | None = None) -> DataFrame:
    idx = idx or jobs.IndexTables(t.house_price_quarters)
    return enrich.enrich_loans(_loans(t), idx.catalog, idx.state_ids, idx.monthly, t.market_rates)


_KEY = ["agency_id", "loan_sequence_number"]


def select_hpi_index(spark: SparkSession, root: str) -> DataFrame:
    t = _raw(spark, root)
    idx = jobs.IndexTables(t.house_price_quarters)
    return enrich.select_hpi_index(_loans(t), idx.catalog, idx.state_ids).select(
        *_KEY, "hpi_index_id")


def hpi_at_origination(spark: SparkSession, root: str) -> DataFrame:
    t = _raw(spark, root)
    idx = jobs.IndexTables(t.house_price_quarters)
    chosen = enrich.select_hpi_index(_loans(t), idx.catalog, idx.state_ids)
    return enrich.hpi_at_origination(chosen, idx.monthly).select(
        *_KEY, "hpi_index_id", "hpi_at_origination")


def spread_at_origination(spark: SparkSession, root: str) -> DataFrame:
    t = _raw(spark, root)
    return enrich.spread_at_origination(_loans(t), t.market_rates).select(*_KEY, "sato")


# Reports

def default_rates_by_vintage(spark: SparkSession, root: str) -> DataFrame:
    return reports.default_rates_by_vintage(_loans(_raw(spark, root)))


def vintage_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.vintage_report(reports.default_rates_by_vintage(_loans(_raw(spark, root))))


def _bucket_base(t: RawTables, loans: DataFrame | None = None) -> DataFrame:
    base = loans if loans is not None else _loans(t)
    weights = loan_plans.weighted_panel(base, t.fannie_performance, t.freddie_performance,
                                        *BUCKET_REPORT_DATES)
    return reports.monthly_default_rates_by_bucket(weights)


def monthly_default_rates_by_bucket(spark: SparkSession, root: str) -> DataFrame:
    return _bucket_base(_raw(spark, root))


def default_rate_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.default_rate_by_month(_bucket_base(_raw(spark, root)))


def prepayment_speeds_by_vintage(spark: SparkSession, root: str) -> DataFrame:
    t = _raw(spark, root)
    panel = loan_plans.weighted_panel(_loans(t), t.fannie_performance, t.freddie_performance,
                                      extra_row_columns=("zero_balance_code",))
    return reports.prepayment_speeds_by_vintage(panel)


def default_percent_by_vintage_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.default_percent_by_vintage_month(_bucket_base(_raw(spark, root)))


def _at_risk(t: RawTables, dates, loans: DataFrame | None = None) -> DataFrame:
    idx = jobs.IndexTables(t.house_price_quarters)
    base = loans if loans is not None else _loans(t)
    loans = (enrich.enrich_loans(base, idx.catalog, idx.state_ids, idx.monthly, t.market_rates)
             .where(F.col("vintage").isin(*CRISIS_VINTAGES)))
    weights = loan_plans.weighted_panel(loans, t.fannie_performance, t.freddie_performance, *dates)
    return reports.at_risk_loan_months(weights, idx.monthly, CRISIS_VINTAGES)


def loan_level_default_rates(spark: SparkSession, root: str) -> DataFrame:
    return reports.loan_level_default_rates(_at_risk(_raw(spark, root), HAZARD_DATES))


def bucketed_default_rates(spark: SparkSession, root: str) -> DataFrame:
    return reports.bucketed_default_rates(_at_risk(_raw(spark, root), BUCKETED_DATES))


def compact_bucketed_default_rates(spark: SparkSession, root: str) -> DataFrame:
    return reports.bucketed_default_rates(_at_risk(_raw(spark, root), BUCKETED_DATES), compact=True)


def default_rate_by_fico(spark: SparkSession, root: str, min_balance: float = 1e10) -> DataFrame:
    bucketed = reports.bucketed_default_rates(_at_risk(_raw(spark, root), BUCKETED_DATES))
    return reports.default_rate_by_fico(bucketed, min_balance)


def default_rate_by_current_ltv(spark: SparkSession, root: str,
                                min_balance: float = 1e10) -> DataFrame:
    bucketed = reports.bucketed_default_rates(_at_risk(_raw(spark, root), BUCKETED_DATES))
    return reports.default_rate_by_current_ltv(bucketed, min_balance)


def defaults_by_seller(spark: SparkSession, root: str) -> DataFrame:
    return reports.defaults_by_seller(_loans(_raw(spark, root)), CRISIS_VINTAGES)


def top_sellers_by_default_rate(spark: SparkSession, root: str,
                                min_balance: float = 1e10) -> DataFrame:
    by_seller = reports.defaults_by_seller(_loans(_raw(spark, root)), CRISIS_VINTAGES)
    return reports.top_sellers_by_default_rate(by_seller, min_balance)


def defaults_by_state(spark: SparkSession, root: str) -> DataFrame:
    return reports.defaults_by_state(_loans(_raw(spark, root)), CRISIS_VINTAGES)


def defaults_by_msa(spark: SparkSession, root: str) -> DataFrame:
    return reports.defaults_by_msa(_loans(_raw(spark, root)), CRISIS_VINTAGES)


# Loans over time


# Parties, ids, HARP links, batches and raw-file checks

def _registry(t: RawTables) -> DataFrame:
    """The stored registry, after adding the names it lacks; ids given once never change."""
    return jobs.extend_servicer_registry(
        t, f"{storage.warehouse_dir(t.spark, t.root)}/servicer_registry")


def extend_servicer_registry(spark: SparkSession, root: str) -> DataFrame:
    return _registry(_raw(spark, root))


def resolve_loan_parties(spark: SparkSession, root: str) -> DataFrame:
    t = _raw(spark, root)
    return parties.resolve_parties(t.fannie_acquisition, t.fannie_performance,
                                   t.freddie_origination, _registry(t))


def loan_ids(spark: SparkSession, root: str) -> DataFrame:
    t = _raw(spark, root)
    return parties.loan_ids(t.fannie_acquisition, t.freddie_origination)


def link_harp_loans(spark: SparkSession, root: str) -> DataFrame:
    t = _raw(spark, root)
    return parties.link_harp(t.fannie_acquisition, t.freddie_origination, t.harp_mapping)


def raw_file_round_trip(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.raw_file_round_trip(_raw(spark, root))


# Stored tables

def fannie_zero_balance_table(spark: SparkSession, root: str) -> DataFrame:
    t = _raw(spark, root)
    return warehouse.fannie_zero_balance_table(t.fannie_acquisition, t.fannie_performance)


def freddie_zero_balance_table(spark: SparkSession, root: str) -> DataFrame:
    t = _raw(spark, root)
    return warehouse.freddie_zero_balance_table(t.freddie_origination, t.freddie_performance)


def fannie_loans_table(spark: SparkSession, root: str) -> DataFrame:
    t = _raw(spark, root)
    return warehouse.fannie_loans_table(t.fannie_acquisition, t.fannie_performance, t.harp_mapping,
                                        _registry(t), jobs.IndexTables(t.house_price_quarters),
                                        t.market_rates)


def freddie_loans_table(spark: SparkSession, root: str) -> DataFrame:
    t = _raw(spark, root)
    return warehouse.freddie_loans_table(t.freddie_origination, t.freddie_performance,
                                         _registry(t), jobs.IndexTables(t.house_price_quarters),
                                         t.market_rates)


def load_fannie_quarters(spark: SparkSession, root: str) -> DataFrame:
    t = _raw(spark, root)
    return jobs.load_agency(t, storage.warehouse_dir(spark, root), conform.FANNIE)


def load_freddie_quarters(spark: SparkSession, root: str) -> DataFrame:
    t = _raw(spark, root)
    return jobs.load_agency(t, storage.warehouse_dir(spark, root), conform.FREDDIE)


def load_text_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Load both agencies, then the delivered text files on top."""
    t, out = _raw(spark, root), f"{storage.warehouse_dir(spark, root)}/delivery"
    for agency in (conform.FANNIE, conform.FREDDIE):
        jobs.load_agency(t, out, agency, replace_all=True)
    return jobs.load_text_delivery(t, out)


# The dates and vintages of the analysis tables of a loan database.
REPORT_OPTIONS = {"bucket_dates": BUCKET_REPORT_DATES, "hazard_dates": HAZARD_DATES,
                  "bucketed_dates": BUCKETED_DATES, "vintages": CRISIS_VINTAGES}


def build_loan_database(spark: SparkSession, root: str) -> DataFrame:
    """Build the database from the raw tables alone, and make it the session's current one."""
    return database.build_loan_database(
        _raw(spark, root), f"{storage.warehouse_dir(spark, root)}/database", **REPORT_OPTIONS)


def apply_revised_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Load both agencies, then take over the delivered market rates and house prices."""
    t, out = _raw(spark, root), f"{storage.warehouse_dir(spark, root)}/revised"
    for agency in (conform.FANNIE, conform.FREDDIE):
        jobs.load_agency(t, out, agency, replace_all=True)
    return database.apply_revised_lookups(t, out, **REPORT_OPTIONS)


def load_reference_files(spark: SparkSession, root: str) -> DataFrame:
    return jobs.load_reference_files(_raw(spark, root),
                                     f"{storage.warehouse_dir(spark, root)}/lookups")


# Geography

def msa_names(spark: SparkSession, root: str) -> DataFrame:
    return geography.msa_names(_raw(spark, root).county_crosswalk)


def msa_county_mapping(spark: SparkSession, root: str) -> DataFrame:
    return geography.msa_county_mapping(_raw(spark, root).county_crosswalk)


def county_default_rates(spark: SparkSession, root: str,
                         states=geography.DEFAULT_MAP_STATES) -> DataFrame:
    t = _raw(spark, root)
    by_msa = reports.defaults_by_msa(_loans(t), CRISIS_VINTAGES)
    return geography.county_default_rates(by_msa, t.county_crosswalk, states)


# Hazard model

def _features(t: RawTables) -> DataFrame:
    return survival.hazard_features(reports.loan_level_default_rates(_at_risk(t, HAZARD_DATES)))


def hazard_features(spark: SparkSession, root: str) -> DataFrame:
    return _features(_raw(spark, root))


def sample_loan_months(spark: SparkSession, root: str, fraction: float = 0.2,
                       seed: int = 0) -> DataFrame:
    return survival.sample_loan_months(_features(_raw(spark, root)), fraction, seed)


def _stored_features(t: RawTables) -> DataFrame:
    """The features checkpointed once, for queries that scan them several times."""
    shared_dir(t.spark)
    return _features(t).checkpoint(eager=True)


def _fit(t: RawTables, ties: str = "efron"):
    features = _stored_features(t)
    return features, survival.cox_fit(features, ties=ties)


def cox_hazard_fit(spark: SparkSession, root: str) -> DataFrame:
    return _fit(_raw(spark, root))[1].coefficients(spark)


def cox_hazard_fit_breslow(spark: SparkSession, root: str) -> DataFrame:
    return _fit(_raw(spark, root), ties="breslow")[1].coefficients(spark)


def cox_model_summary(spark: SparkSession, root: str) -> DataFrame:
    return _fit(_raw(spark, root))[1].summary(spark)


def cox_concordance(spark: SparkSession, root: str) -> DataFrame:
    features, model = _fit(_raw(spark, root))
    return survival.concordance(model, features)


def cox_relative_risk(spark: SparkSession, root: str) -> DataFrame:
    features, model = _fit(_raw(spark, root))
    return survival.relative_risk(model, features)


def covariate_ranges(spark: SparkSession, root: str) -> DataFrame:
    return survival.covariate_ranges(_features(_raw(spark, root)))


def covariate_ranges_approx(spark: SparkSession, root: str) -> DataFrame:
    return survival.covariate_ranges_approx(_features(_raw(spark, root)))


def hazard_curves(spark: SparkSession, root: str) -> DataFrame:
    features, model = _fit(_raw(spark, root))
    return survival.hazard_curves(model, survival.covariate_ranges(features))


def fit_default_hazard_model(spark: SparkSession, root: str) -> DataFrame:
    t = _raw(spark, root)
    out = f"{storage.warehouse_dir(spark, root)}/hazard_model"
    return jobs.fit_default_hazard_model(_features(t), out).coefficients(spark)


# Whole jobs

def _shared_bases(t: RawTables):
    """Loans and at-risk rows stored once for jobs that build many tables.

    The at-risk rows are built for the wider bucketed window; the hazard
    window's rows are the same rows filtered to its end month, because a
    window end only filters months and never changes a kept row's values.
    """
    loans = materialize(_loans(t))
    at_risk = materialize(_at_risk(t, BUCKETED_DATES, loans))
    hazard_rows = at_risk.where(F.col("date") <= F.lit(HAZARD_DATES[1]).cast("date"))
    return loans, at_risk, hazard_rows


def refresh_analysis_tables(spark: SparkSession, root: str) -> DataFrame:
    t = _raw(spark, root)
    loans, at_risk, hazard_rows = _shared_bases(t)
    tables = {
        "default_rates_by_vintage": reports.default_rates_by_vintage(loans),
        "monthly_default_rates_by_bucket": _bucket_base(t, loans),
        "loan_level_default_rates": reports.loan_level_default_rates(hazard_rows),
        "bucketed_default_rates": reports.bucketed_default_rates(at_risk),
        "defaults_by_seller": reports.defaults_by_seller(loans, CRISIS_VINTAGES),
        "defaults_by_state": reports.defaults_by_state(loans, CRISIS_VINTAGES),
        "defaults_by_msa": reports.defaults_by_msa(loans, CRISIS_VINTAGES),
        "msa_names": geography.msa_names(t.county_crosswalk),
        "msa_county_mapping": geography.msa_county_mapping(t.county_crosswalk),
    }
    return jobs.refresh_analysis_tables(tables, f"{storage.warehouse_dir(spark, root)}/analysis")


def build_house_price_index_files(spark: SparkSession, root: str) -> DataFrame:
    t = _raw(spark, root)
    return jobs.build_house_price_index_files(
        t.house_price_quarters, f"{storage.warehouse_dir(spark, root)}/house_price_index")


def default_risk_report(spark: SparkSession, root: str, min_balance: float = 1e10,
                        map_states=geography.DEFAULT_MAP_STATES) -> DataFrame:
    t = _raw(spark, root)
    loans, at_risk, hazard_rows = _shared_bases(t)
    by_msa = reports.defaults_by_msa(loans, CRISIS_VINTAGES)
    bucketed = reports.bucketed_default_rates(at_risk)
    features = materialize(survival.hazard_features(reports.loan_level_default_rates(hazard_rows)))
    sections = {
        "vintage_report": reports.vintage_report(reports.default_rates_by_vintage(loans)),
        "state_map": geography.state_map_records(reports.defaults_by_state(loans, CRISIS_VINTAGES)),
        "county_map": geography.county_map_records(
            geography.county_default_rates(by_msa, t.county_crosswalk, map_states)),
        "default_rate_by_fico": reports.default_rate_by_fico(bucketed, min_balance),
        "default_rate_by_current_ltv": reports.default_rate_by_current_ltv(bucketed, min_balance),
        "default_rate_by_month": reports.default_rate_by_month(_bucket_base(t, loans)),
    }
    try:
        model = survival.cox_fit(features)
        sections["model_summary"] = model.summary(spark)
        sections["hazard_curves"] = survival.hazard_curves(model, survival.covariate_ranges(features))
    except survival.CoxFitError as exc:
        # The report still carries every other section; the model's failure is
        # itself reported (for example too few defaults).
        sections["model_error"] = spark.createDataFrame([(str(exc),)], "message string")
    return jobs.default_risk_report(sections, f"{storage.warehouse_dir(spark, root)}/report")


# Streams

def _stream_dir(spark: SparkSession, root: str, name: str) -> str:
    return f"{storage.warehouse_dir(spark, root)}/streams/{name}"
