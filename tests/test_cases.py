"""Hand-computed cases for the library's building blocks.

Each test builds a few rows by hand (made up for the test) and checks a
value worked out on paper.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanscope.functions import columns as C
from loanscope.operators import conform, geography, history, hpi, parties
from loanscope.plans import loans as loan_plans
from loanscope.plans import reports, warehouse
from loanscope.sources.schemas import (
    FANNIE_ACQUISITION, FANNIE_PERFORMANCE, FREDDIE_ORIGINATION, FREDDIE_PERFORMANCE,
    HOUSE_PRICE_QUARTERS, COUNTY_CROSSWALK,
)

D = dt.date


def _rows(spark, schema, dicts):
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(d.get(n) for n in names) for d in dicts], schema)


def test_rate_conversions(spark):
    row = spark.range(1).select(C.cpr(F.lit(0.01)).alias("c"), C.annualize(F.lit(0.01)).alias("a"),
                                C.cpr(F.lit(None).cast("double")).alias("n")).first()
    assert row["c"] == pytest.approx(11.361513, abs=1e-6)
    assert row["a"] == pytest.approx(0.113615, abs=1e-6)
    assert row["n"] is None


def test_bands_use_exact_decimals(spark):
    df = spark.createDataFrame([(Decimal("6.1000"), 719)], "x decimal(7,4), s int")
    row = df.select(C.bucketize("x", "0.1").alias("b"), C.bucketize("s", 50).alias("f")).first()
    assert row["b"] == Decimal("6.1") and row["f"] == 700


def test_weighted_mean_skips_missing_values(spark):
    df = spark.createDataFrame([(700, 100), (None, 300), (800, 300)], "v int, w int")
    assert df.agg(C.weighted_mean("v", "w")).first()[0] == pytest.approx(775.0)


def test_fannie_terms(spark):
    acq = _rows(spark, FANNIE_ACQUISITION, [
        {"loan_sequence_number": "1", "dti": Decimal("32.50"), "zip_code": "021",
         "first_payment_date": "03/2006", "original_loan_term": 360, "occupancy_status": "P",
         "loan_purpose": "R", "mip": Decimal("12.49"), "number_of_units": "2",
         "original_interest_rate": Decimal("6.5"), "original_upb": Decimal("1"),
         "origination_date": "01/2006", "source_file": "fannie/2006Q1/Acquisition_2006Q1.txt"},
        {"loan_sequence_number": "2", "first_payment_date": "3/2006", "occupancy_status": "X",
         "loan_purpose": "Q", "original_interest_rate": Decimal("6.5"),
         "original_upb": Decimal("1"), "origination_date": "01/2006", "source_file": "f"},
    ])
    rows = {r["loan_sequence_number"]: r for r in conform.fannie_loan_terms(acq).collect()}
    one = rows["1"]
    assert (one["dti"], one["postal_code"], one["maturity_date"], one["vintage"]) == (
        33, 2100, D(2036, 3, 1), 2006)
    assert (one["occupancy_status"], one["loan_purpose"], one["mip"], one["number_of_units"]) == (
        "O", "N", 12, 2)
    two = rows["2"]
    assert two["first_payment_date"] == D(2006, 3, 1) and two["maturity_date"] is None
    assert two["occupancy_status"] is None and two["loan_purpose"] is None


def test_freddie_terms_blank_and_placeholder(spark):
    orig = _rows(spark, FREDDIE_ORIGINATION, [
        {"loan_sequence_number": "F1", "credit_score": "   ", "dti": "999", "mip": "025",
         "postal_code": "94100", "first_payment_date": 200603, "maturity_date": 203602},
    ])
    r = conform.freddie_loan_terms(orig).first()
    assert (r["credit_score"], r["dti"], r["mip"], r["postal_code"]) == (None, 999, 25, 94100)
    assert (r["first_payment_date"], r["maturity_date"], r["vintage"]) == (
        D(2006, 3, 1), D(2036, 2, 1), 2006)
    bad = _rows(spark, FREDDIE_ORIGINATION, [{"loan_sequence_number": "F2", "credit_score": "7a1",
                                              "first_payment_date": 200603}])
    with pytest.raises(Exception, match="non-digit"):
        conform.freddie_loan_terms(bad).collect()


@pytest.mark.parametrize("path,batch", [
    ("fannie/2006Q1/Acquisition_2006Q1.txt", "2006Q1"),
    ("freddie/historical_data1_Q12006/historical_data1_Q12006.txt", "2006Q1"),
    ("fannie/HARP_Files/Acquisition_HARP.txt", "HARP"),
    ("freddie/harp_historical_data1/harp_historical_data1.txt", "HARP"),
])
def test_batch_names(spark, path, batch):
    df = spark.createDataFrame([(path,)], "source_file string")
    assert df.select(conform.batch_of()).first()[0] == batch


def test_default_rules_per_agency(spark):
    fannie = _rows(spark, FANNIE_PERFORMANCE, [
        {"loan_sequence_number": "A", "reporting_period": D(2006, m, 1), "dq_status": s}
        for m, s in ((1, "0"), (2, "X"), (3, "7"))])
    freddie = _rows(spark, FREDDIE_PERFORMANCE, [
        {"loan_sequence_number": "B", "reporting_period": p, "dq_status": s}
        for p, s in (("200601", "0"), ("200602", "XX"), ("200603", "0"))])
    rows = history.first_serious_delinquency(fannie, freddie).collect()
    assert [(r["agency_id"], r["loan_sequence_number"], r["first_serious_dq_date"]) for r in rows] == [
        (1, "B", D(2006, 2, 1))]


def _gap_rows(spark):
    upbs = {1: Decimal("99"), 2: None, 3: Decimal("97"), 5: Decimal("95")}
    fannie = _rows(spark, FANNIE_PERFORMANCE, [
        {"loan_sequence_number": "L", "reporting_period": D(2006, m, 1), "current_upb": u,
         "dq_status": "0", "loan_age": m} for m, u in upbs.items()])
    freddie = _rows(spark, FREDDIE_PERFORMANCE, [
        {"loan_sequence_number": "L", "reporting_period": f"20060{m}", "current_upb": u,
         "dq_status": "0", "loan_age": m} for m, u in upbs.items()])
    acq = _rows(spark, FANNIE_ACQUISITION, [{
        "loan_sequence_number": "L", "original_upb": Decimal("100"), "first_payment_date": "01/2006",
        "original_interest_rate": Decimal("6"), "origination_date": "12/2005", "source_file": "f"}])
    orig = _rows(spark, FREDDIE_ORIGINATION, [{
        "loan_sequence_number": "L", "original_upb": Decimal("100"), "first_payment_date": 200601,
        "original_interest_rate": Decimal("6"), "source_file": "f"}])
    return acq, fannie, orig, freddie


def test_gap_aware_previous_month(spark):
    acq, fannie, orig, freddie = _gap_rows(spark)
    f = sorted(loan_plans.fannie_monthly_panel(acq, fannie).collect(), key=lambda r: r["date"])
    assert [r["previous_upb"] for r in f] == [None, Decimal("99"), None, None]
    assert f[1]["current_upb"] is None
    r = sorted(loan_plans.freddie_monthly_panel(orig, freddie).collect(), key=lambda r: r["date"])
    assert [x["previous_upb"] for x in r] == [None, Decimal("99"), None, None]
    assert r[1]["current_upb"] == Decimal("100")
    w = loan_plans.loan_month_weights(acq, fannie, orig, freddie)
    for agency in (0, 1):
        rows = sorted(w.where(F.col("agency_id") == agency).collect(), key=lambda r: r["date"])
        assert [float(x["previous_weight"]) for x in rows] == [100, 99, 100, 100]


def test_restated_month_keeps_highest_status(spark):
    fannie = _rows(spark, FANNIE_PERFORMANCE, [
        {"loan_sequence_number": "L", "reporting_period": D(2006, 1, 1), "current_upb": Decimal(u),
         "dq_status": s} for s, u in (("X", "90"), ("2", "80"), ("2", "85"), ("1", "99"), ("2", "85"))])
    acq = _rows(spark, FANNIE_ACQUISITION, [{"loan_sequence_number": "L", "source_file": "f",
                                             "original_upb": Decimal(1), "origination_date": "x",
                                             "original_interest_rate": Decimal(1)}])
    rows = loan_plans.fannie_monthly_panel(acq, fannie).collect()
    assert len(rows) == 1 and rows[0]["dq_status"] == 2 and rows[0]["current_upb"] == Decimal("85")


def test_first_coded_month_is_the_outcome(spark):
    fannie = _rows(spark, FANNIE_PERFORMANCE, [
        {"loan_sequence_number": "L", "reporting_period": D(2006, 5, 1), "zero_balance_code": "01",
         "zero_balance_date": "05/2006"},
        {"loan_sequence_number": "L", "reporting_period": D(2006, 6, 1), "zero_balance_code": "09",
         "zero_balance_date": "06/2006"}])
    freddie = _rows(spark, FREDDIE_PERFORMANCE, [])
    acq = _rows(spark, FANNIE_ACQUISITION, [{"loan_sequence_number": "L", "source_file": "f",
                                             "original_upb": Decimal(1), "origination_date": "x",
                                             "original_interest_rate": Decimal(1)}])
    orig = _rows(spark, FREDDIE_ORIGINATION, [])
    out = loan_plans.loan_outcomes(acq, fannie, orig, freddie).first()
    assert (out["final_zero_balance_code"], out["final_zero_balance_date"]) == (1, D(2006, 5, 1))
    assert warehouse.fannie_zero_balance_table(acq, fannie).count() == 2
    ranks = [r["event_rank"] for r in history.zero_balance_events(fannie, freddie).orderBy("date").collect()]
    assert ranks == [1, 2]


def test_freddie_proceeds_codes(spark):
    freddie = _rows(spark, FREDDIE_PERFORMANCE, [
        {"loan_sequence_number": "F", "reporting_period": f"20060{i}", "zero_balance_code": "03",
         "net_sales_proceeds": p} for i, p in ((1, "C"), (2, "U"), (3, "1200"))])
    orig = _rows(spark, FREDDIE_ORIGINATION, [{"loan_sequence_number": "F", "first_payment_date": 200601,
                                               "original_upb": Decimal(1), "source_file": "f",
                                               "original_interest_rate": Decimal(1)}])
    got = [r["net_sales_proceeds"] for r in
           warehouse.freddie_zero_balance_table(orig, freddie).orderBy("date").collect()]
    assert got == [None, None, Decimal("1200.00")]


def test_interpolation_between_quarters(spark):
    q = _rows(spark, HOUSE_PRICE_QUARTERS, [
        {"kind": "state", "area": "GA", "yr": 2006, "qtr": 1, "index_nsa": 100.0},
        {"kind": "state", "area": "GA", "yr": 2006, "qtr": 2, "index_nsa": 121.0},
        {"kind": "metro_purchase_only", "area": "25980", "area_name": "M", "yr": 2006, "qtr": 3,
         "index_nsa": 50.0}])
    monthly = hpi.monthly_house_price_index(hpi.combined_quarterly_hpi(q))
    got = {(r["hpi_index_id"], r["date"]): r["hpi"] for r in monthly.collect()}
    assert got[(1, D(2006, 3, 1))] == 100.0 and got[(1, D(2006, 6, 1))] == 121.0
    assert got[(1, D(2006, 4, 1))] == pytest.approx(106.560224, abs=1e-6)
    assert got[(1, D(2006, 5, 1))] == pytest.approx(113.550813, abs=1e-6)
    assert got[(25980, D(2006, 9, 1))] == 50.0
    assert len(got) == 5


def test_index_choice_levels(spark):
    catalog = spark.createDataFrame(
        [(25980, "M", "MSA Purchase Only", D(2000, 9, 1)), (11, "GA", "State", D(1975, 3, 1))],
        "id int, name string, type string, first_date date")
    state_ids = spark.createDataFrame([("GA", 11)], "state string, id int")
    loans = spark.createDataFrame(
        [("a", 25980, "GA", D(2000, 10, 1)), ("b", 25980, "GA", D(2000, 11, 1)),
         ("c", None, "PR", D(2000, 11, 1))],
        "loan_sequence_number string, msa int, property_state string, first_payment_date date")
    from loanscope.operators import enrich
    got = {r["loan_sequence_number"]: r["hpi_index_id"]
           for r in enrich.select_hpi_index(loans, catalog, state_ids).collect()}
    assert got == {"a": 11, "b": 25980, "c": 0}


def test_spread_uses_short_rate_for_short_terms(spark):
    rates = spark.createDataFrame([(D(2006, 1, 1), Decimal("6.22"), Decimal("5.84"))],
                                  "month date, zero_point_rate_30_year decimal(7,2), "
                                  "zero_point_rate_15_year decimal(7,2)")
    loans = spark.createDataFrame([("a", 360, Decimal("6.5"), D(2006, 3, 1)),
                                   ("b", 180, Decimal("6.5"), D(2006, 3, 1)),
                                   ("c", None, Decimal("6.5"), D(2006, 3, 1))],
                                  "loan_sequence_number string, original_loan_term int, "
                                  "original_interest_rate decimal(7,4), first_payment_date date")
    from loanscope.operators import enrich
    got = {r["loan_sequence_number"]: r["sato"] for r in enrich.spread_at_origination(loans, rates).collect()}
    assert got == {"a": Decimal("0.2800"), "b": Decimal("0.6600"), "c": Decimal("0.2800")}


def test_divided_metros(spark):
    cw = _rows(spark, COUNTY_CROSSWALK, [
        {"cbsa_code": 100, "cbsa_name": "Big", "msad_code": 104, "msad_name": "East", "county": "A",
         "state_abbreviation": "CA", "state_fips": 6, "county_fips": 1},
        {"cbsa_code": 100, "cbsa_name": "Big", "msad_code": 108, "msad_name": "West", "county": "B",
         "state_abbreviation": "CA", "state_fips": 6, "county_fips": 3}])
    assert geography.msa_names(cw).count() == 3
    unnamed = cw.withColumn("msad_name", F.lit(None).cast("string"))
    assert {r["name"] for r in geography.msa_names(unnamed).collect()} == {"Big"}
    assert geography.msa_county_mapping(cw).count() == 4
    by_msa = spark.createDataFrame([(100, 1, Decimal(5), 0.5), (104, 1, Decimal(7), 0.25)],
                                   "msa int, loan_count bigint, balance decimal(24,2), default_rate double")
    rows = geography.county_default_rates(by_msa, cw).collect()
    assert [(r["state"], r["county_fips"], r["default_rate"]) for r in rows] == [("ca", 1, 0.25)]


def test_bucketed_labels_repeat_unless_compact(spark):
    at_risk = spark.createDataFrame(
        [(701, 30.0, 33, Decimal("6.5"), Decimal("6.2800"), "P", "R", 0, Decimal("100")),
         (702, 30.0, 33, Decimal("6.5"), Decimal("6.2800"), "P", "R", 1, Decimal("50"))],
        "credit_score int, ccltv double, dti int, original_interest_rate decimal(7,4), "
        "analysis_sato decimal(9,4), loan_purpose string, channel string, defaulted int, "
        "previous_weight decimal(14,2)")
    assert reports.bucketed_default_rates(at_risk).count() == 2
    compact = reports.bucketed_default_rates(at_risk, compact=True).collect()
    assert len(compact) == 1 and compact[0]["credit_score"] == 700 and compact[0]["sato"] == 6.2
    assert compact[0]["defaulted_balance"] == Decimal("50") and compact[0]["denom"] == Decimal("150")


def test_registry_merge_is_idempotent(spark):
    registry = spark.createDataFrame([(1, "A BANK"), (5, "B BANK")], "id int, name string")
    candidates = spark.createDataFrame([("A BANK",), ("A BANK ",), ("a bank",), ("C",)], "name string")
    merged = parties.extend_registry(registry, candidates)
    got = {r["name"]: r["id"] for r in merged.collect()}
    assert got["A BANK"] == 1 and got["B BANK"] == 5
    assert sorted(got[n] for n in ("A BANK ", "a bank", "C")) == [6, 7, 8]
    again = parties.extend_registry(merged, candidates)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_cpr_is_a_sql_function(spark):
    C.register_sql_functions(spark)
    assert spark.sql("SELECT cpr(0.01) AS c").first()["c"] == pytest.approx(11.361513, abs=1e-6)


def test_json_records_round_and_omit_nulls(spark):
    df = spark.createDataFrame([("us-ca", 0.123456789, None)], "`hc-key` string, value double, msa_name string")
    assert geography.to_json_records(df).first()["json"] == '{"hc-key":"us-ca","value":0.1235}'


def test_state_and_county_map_keys(spark):
    by_state = spark.createDataFrame([("CA", 0.25), (None, 0.5)], "property_state string, default_rate double")
    assert [r["hc-key"] for r in geography.state_map_records(by_state).collect()] == ["us-ca"]
    counties = spark.createDataFrame([("ca", 1, "A", "M", 0.5, Decimal(1))],
                                     "state string, county_fips int, county string, msa_name string, "
                                     "default_rate double, balance decimal(24,2)")
    assert geography.county_map_records(counties).first()["hc-key"] == "us-ca-001"


def test_consecutive_ids_follow_name_order(spark):
    names = spark.createDataFrame([(f"N{i:04d}",) for i in range(997)], "name string").repartition(7)
    got = sorted((r["name"], r["id"]) for r in parties.consecutive_ids(names, "name", 22).collect())
    assert got == [(f"N{i:04d}", 22 + i) for i in range(997)]


def test_sato_can_be_the_stored_spread(spark):
    weights = spark.createDataFrame(
        [(2006, D(2009, 1, 1), None, 700, 30, Decimal("80"), None, Decimal("100"), Decimal("100"),
          150.0, 7, Decimal("6.5000"), Decimal("0.2800"))],
        "vintage int, date date, first_serious_dq_date date, credit_score int, dti int, "
        "oltv decimal(7,2), ocltv decimal(7,2), previous_weight decimal(14,2), "
        "original_upb decimal(14,2), hpi_at_origination double, hpi_index_id int, "
        "original_interest_rate decimal(7,4), sato decimal(8,4)")
    hpi = spark.createDataFrame([(7, D(2009, 1, 1), 100.0)], "hpi_index_id int, date date, hpi double")
    market = reports.at_risk_loan_months(weights, hpi).first()
    spread = reports.at_risk_loan_months(weights, hpi, sato="spread").first()
    assert market["analysis_sato"] == Decimal("6.2200") and spread["analysis_sato"] == Decimal("0.2800")
    assert market["ccltv"] == pytest.approx(120.0)


def test_hot_loan_with_many_copies_keeps_one_row_per_month(spark):
    # Made-up rows: one loan carries thousands of copies and restatements.
    rows = []
    for m in range(1, 13):
        rows += [{"loan_sequence_number": "HOT", "reporting_period": D(2006, m, 1),
                  "current_upb": Decimal(1000 - m), "dq_status": "0", "loan_age": m}] * 300
        rows.append({"loan_sequence_number": "HOT", "reporting_period": D(2006, m, 1),
                     "current_upb": Decimal(1000 - m), "dq_status": "3", "loan_age": m})
    perf = _rows(spark, FANNIE_PERFORMANCE, rows).repartition(8)
    acq = _rows(spark, FANNIE_ACQUISITION, [{"loan_sequence_number": "HOT", "source_file": "f",
                                             "original_upb": Decimal(1000), "origination_date": "x",
                                             "original_interest_rate": Decimal(1)}])
    got = sorted(loan_plans.fannie_monthly_panel(acq, perf).collect(), key=lambda r: r["date"])
    assert len(got) == 12 and all(r["dq_status"] == 3 for r in got)
    assert [r["previous_dq_status"] for r in got] == [None] + [3] * 11


def test_small_loans_keep_the_same_months_with_one_shuffle(spark):
    rows = spark.createDataFrame(
        [(loan, date and dt.date(2010, date, 1), upb, status, age, flag)
         for loan in ("A", "B")
         for date, upb, status, age, flag in [
             (1, 9.0, 0, 1, "N"), (1, 9.0, 0, 1, "N"), (1, 9.0, 0, 1, None),
             (2, 8.0, None, 2, "N"), (2, 7.0, 1, 2, "N"),
             (4, None, 1, 4, "Y"), (4, 5.0, 1, None, "Y"), (None, 1.0, 0, 9, "N"), (None, 2.0, 0, 9, "N")]],
        "loan_sequence_number string, date date, current_upb double, dq_status int, loan_age int, flag string")
    usual, once = (history.keep_one_row_per_month(rows, partitions=3, small_loans=small) for small in (False, True))
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (usual, once)]
    assert [plan.count("Exchange ") for plan in plans] == [2, 1]
    assert sorted(map(str, once.collect())) == sorted(map(str, usual.collect()))
    assert once.count() == 8


def test_original_servicer_is_that_of_a_missing_month_first(spark):
    rows = spark.createDataFrame(
        [("A", dt.date(2010, 1, 1), "X"), ("A", None, "Z"), ("A", None, "Y"), ("A", dt.date(2009, 1, 1), "Y"),
         ("B", dt.date(2010, 2, 1), "X"), ("B", dt.date(2010, 1, 1), "Z"), ("B", dt.date(2009, 1, 1), "")],
        "loan_sequence_number string, reporting_period date, servicer_name string")
    found = history.original_servicer(rows)
    assert {tuple(r) for r in found.collect()} == {("A", "Y"), ("B", "Z")}
