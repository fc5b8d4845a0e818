"""Physical plan checks: the shapes that keep the jobs scalable.

* no Cartesian product or nested-loop join anywhere,
* no row-at-a-time Python UDF,
* scans read only the columns a query uses,
* lookups are broadcast, monthly rows are reduced per (loan, month) before
  their shuffle,
* loan-history summaries aggregate partially before their shuffle.
"""

from __future__ import annotations

import re

import pytest

from loanscope import queries
from loanscope.functions.columns import FREDDIE
from loanscope.plans import database, jobs
from loanscope.sources.loan_store import LoanStore
from loanscope.sources.raw import RawTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PLAN_QUERIES = ["unified_loan_attributes", "loan_month_weights", "monthly_default_rates_by_bucket",
                "loan_level_default_rates", "bucketed_default_rates", "defaults_by_seller",
                "zero_balance_events", "link_harp_loans", "county_default_rates",
                "fannie_loans_table", "hazard_features"]


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_no_cartesian_product_or_python_udf(spark, sf0001, name):
    plan = _plan(getattr(queries, name)(spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, f"{name} plans a {bad}"


def test_vintage_report_reads_only_needed_columns(spark, sf0001):
    plan = _plan(queries.default_rates_by_vintage(spark, sf0001))
    scans = re.findall(r"FileScan parquet [^\[]*\[([^\]]*)\][^\n]*fannie_performance", plan)
    assert scans
    for cols in scans:
        names = {c.split("#")[0] for c in cols.split(",")}
        assert names <= {"loan_sequence_number", "reporting_period", "dq_status"}, names


def test_history_summary_aggregates_before_its_shuffle(spark, sf0001):
    plan = _plan(queries.first_serious_delinquency(spark, sf0001))
    assert "partial_min" in plan
    plan = _plan(queries.latest_msa_per_loan(spark, sf0001))
    assert "HashAggregate" in plan and "partial_max" in plan and "SortAggregate" not in plan


def test_loads_leave_months_in_the_buckets_of_the_store(spark, sf0001, tmp_path, monkeypatch):
    dealt = {}

    def write(store, rows, table, in_buckets=False, _write=LoanStore.write):
        dealt[table] = in_buckets and rows.rdd.getNumPartitions() == store.buckets
        return _write(store, rows, table, in_buckets)
    monkeypatch.setattr(LoanStore, "write", write)
    jobs.load_agency(RawTables(spark, sf0001), str(tmp_path), FREDDIE)
    assert dealt["monthly_observations"]


@pytest.mark.parametrize("small_loan_rows, shuffles", [(jobs.SMALL_LOAN_ROWS, 1), (1, 2)])
def test_loads_shuffle_months_once_unless_a_loan_is_large(spark, sf0001, tmp_path, monkeypatch,
                                                          small_loan_rows, shuffles):
    plans = {}

    def write(store, rows, table, in_buckets=False, _write=LoanStore.write):
        plans[table] = _plan(rows)
        return _write(store, rows, table, in_buckets)
    monkeypatch.setattr(LoanStore, "write", write)
    monkeypatch.setattr(jobs, "SMALL_LOAN_ROWS", small_loan_rows)
    jobs.load_agency(RawTables(spark, sf0001), str(tmp_path), FREDDIE)
    months = plans["monthly_observations"].split("Window [")[-1]
    months = months[:months.index("Scan parquet")]
    assert months.count("Exchange ") == shuffles, months
    assert ("partial_max" in months) == (shuffles == 2)  # copies collapse before they are shuffled


def test_jobs_on_the_same_tables_share_index_lookups(spark, sf0001, tmp_path):
    raw = RawTables(spark, sf0001)
    stored = database.store_lookups(raw, str(tmp_path))
    assert jobs.index_tables(stored) is jobs.index_tables(raw)


def test_lookups_are_broadcast(spark, sf0001):
    plan = _plan(queries.hpi_at_origination(spark, sf0001))
    assert "BroadcastHashJoin" in plan


def test_panel_reduces_monthly_rows_before_a_skew_free_shuffle(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        executed = _plan(queries.loan_month_weights(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    # Monthly rows are reduced in each task before their shuffle, so a loan with very
    # many rows still spreads over tasks. The window above them sees at most one row
    # per month of a loan.
    windows = executed.split("Window [")[1:]
    assert len(windows) == 2, executed
    for below in windows:
        spread = re.search(r"Exchange hashpartitioning\(loan_sequence_number#\d+, (date|_groupingexpression)#", below)
        assert spread and spread.start() < below.index("partial_max"), below


def test_equal_ranks_need_no_hash_in_the_shuffle(spark, sf0001):
    # Rows with the same status, balance and age are copies here.
    assert "xxhash64" not in _plan(queries.loan_month_weights(spark, sf0001))
