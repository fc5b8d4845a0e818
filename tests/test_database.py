"""The loan database: every object answers to SQL by name, and reports equal their queries."""

from __future__ import annotations

import re

import pytest

from loanscope import queries

from compare import assert_same_rows

ANALYSIS = ["default_rates_by_vintage", "monthly_default_rates_by_bucket", "loan_level_default_rates",
            "bucketed_default_rates", "defaults_by_seller", "defaults_by_state", "defaults_by_msa",
            "msa_names", "msa_county_mapping"]


@pytest.fixture(scope="module")
def objects(spark, sf001):
    yield {r.object_name: (r.kind, r.row_count) for r in queries.build_loan_database(spark, sf001).collect()}
    spark.catalog.setCurrentDatabase("default")


def test_every_object_answers_to_its_name(spark, sf001, objects):
    for name, (kind, count) in objects.items():
        assert spark.sql(f"SELECT * FROM {name}").count() == count, name
        assert kind == ("view" if name == "loan_monthly" else "table")
    assert len(objects) == 11 + len(ANALYSIS)
    months = [queries.fannie_monthly_panel(spark, sf001).count(), queries.freddie_monthly_panel(spark, sf001).count()]
    assert objects["loan_monthly"][1] == objects["monthly_observations"][1] == sum(months)
    assert round(spark.sql("SELECT cpr(0.01)").first()[0], 6) == 11.361513
    assert spark.sql("SELECT cpr(NULL)").first()[0] is None


@pytest.mark.parametrize("name", ANALYSIS)
def test_analysis_tables_equal_their_queries(spark, sf001, objects, name):
    expected = getattr(queries, name)(spark, sf001)
    assert_same_rows(spark.table(name).select(*expected.columns).collect(), expected.collect(), expected.columns)


def test_weights_equal_their_query(spark, sf001, objects):
    expected = queries.loan_month_weights(spark, sf001)
    stored = spark.table("loan_monthly").select(*expected.columns)
    assert stored.exceptAll(expected).isEmpty() and expected.exceptAll(stored).isEmpty()


def test_months_join_their_loans_without_a_shuffle(spark, objects):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = spark.sql("SELECT vintage, sum(previous_weight) FROM loan_monthly GROUP BY vintage")
        plan = plan._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    above, join, below = re.split(r"(SortMergeJoin|ShuffledHashJoin)", plan, maxsplit=1)
    assert "Exchange" in above and "Exchange" not in below
