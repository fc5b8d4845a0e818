"""Stored loans after revised market rates and house prices have been delivered."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from loanscope import queries
from loanscope.functions.columns import FANNIE
from loanscope.operators import enrich
from loanscope.plans import database, jobs
from loanscope.sources import lookups
from loanscope.sources.raw import RawTables


def _stored(spark, out):
    return {(r.agency_id, r.loan_sequence_number): r for r in spark.table(
        f"{database.open_database(spark, out)}.loans").collect()}


def _looked_up(loan):
    return loan.hpi_index_id, loan.hpi_at_origination and round(loan.hpi_at_origination, 6), loan.sato


def test_stored_loans_follow_the_delivered_lookups(spark, sf001):
    out, raw = tempfile.mkdtemp(prefix="loanscope-revised-"), RawTables(spark, sf001)
    try:
        jobs.load_agency(raw, out, FANNIE)
        before = _stored(spark, out)
        report = database.apply_revised_lookups(raw, out, **queries.REPORT_OPTIONS).collect()
        after = _stored(spark, out)
        rates, quarters = lookups.revised(raw.reference_file_lines, raw.market_rates, raw.house_price_quarters)
        index = jobs.IndexTables(quarters)
        plain = enrich.enrich_loans(queries.unified_loan_attributes(spark, sf001).where(F.col("agency_id") == FANNIE),
                                    index.catalog, index.state_ids, index.monthly, rates)
        assert {k: _looked_up(r) for k, r in after.items()} == {
            (r.agency_id, r.loan_sequence_number): _looked_up(r) for r in plain.collect()}
        for key, loan in after.items():  # all else stays
            same = {c: v for c, v in loan.asDict().items() if c not in database.LOOKED_UP}
            assert same == {c: v for c, v in before[key].asDict().items() if c in same}
        changed = [sum(_looked_up(before[k])[i] != _looked_up(after[k])[i] for k in after) for i in range(3)]
        assert changed == [sum(r[c] for r in report) for c in ("index_changed", "hpi_changed", "sato_changed")]
        assert sum(changed) and sum(r.loan_count for r in report) == len(after)
        again = database.apply_revised_lookups(raw, out, **queries.REPORT_OPTIONS).collect()
        assert sorted(again) == sorted(report) and _stored(spark, out) == after
    finally:
        spark.catalog.setCurrentDatabase("default")
