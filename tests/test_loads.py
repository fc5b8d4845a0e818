"""Loads that repeat, shrink, or take lookup tables from delivered text files."""

from __future__ import annotations

import re
import tempfile
from collections import defaultdict

from pyspark.sql import functions as F

from loanscope import queries
from loanscope.functions.columns import FANNIE, FREDDIE
from loanscope.plans import jobs
from loanscope.sources import lookups, storage
from loanscope.sources.loan_store import LoanStore
from loanscope.sources.raw import RawTables
from loanscope.sources.schemas import FACT_TABLES


def _contents(spark, out):
    """Every stored row by table, without regard to order."""
    database = LoanStore(spark, out).register()
    return {table: sorted(map(repr, spark.table(f"{database}.{table}").collect())) for table in FACT_TABLES}


def test_batches_without_rows_disappear(spark, sf0001):
    out, raw = tempfile.mkdtemp(prefix="loanscope-load-"), RawTables(spark, sf0001)
    jobs.load_agency(raw, out, FANNIE)
    before = _contents(spark, out)
    assert before["zero_balance_monthly_observations"]
    jobs.load_agency(raw, out, FANNIE)
    assert _contents(spark, out) == before
    raw.fannie_performance = raw.fannie_performance.withColumn(
        "zero_balance_code", F.lit(None).cast("string"))
    report = jobs.load_agency(raw, out, FANNIE)
    assert not report.where("table_name like 'zero%'").count()
    after = _contents(spark, out)
    assert not after["zero_balance_monthly_observations"]
    assert len(after["loans"]) == len(before["loans"])


def _delivered_counts(lines):
    """Rows that each delivered batch should have, by reading its lines one by one."""
    fields, loans, months, coded = defaultdict(set), defaultdict(set), defaultdict(set), defaultdict(set)
    for path, line in lines:
        if "Loan_Mapping" not in path:
            fields[path].add(tuple(line.split("|")))
    for path, rows in fields.items():
        agency = int(path.startswith("freddie"))
        quarter = re.search(r"(\d{4})Q(\d)|Q(\d)(\d{4})", path)
        batch = "HARP" if "harp" in path.lower() else "{}Q{}".format(*(
            quarter.group(1, 2) if quarter[1] else quarter.group(4, 3)))
        monthly = "Performance" in path or "_time" in path
        width = (31, 23)[agency] if monthly else (25, 26 + (batch == "HARP"))[agency]
        number, code = ((0, 12), (0, 8))[agency] if monthly else ((0, 19)[agency], None)
        for row in rows:
            if len(row) != width:
                continue
            if not monthly:
                loans[agency, batch].add(row[number])
            else:
                months[agency, batch].add((row[0], row[1]))
                if row[code]:
                    coded[agency, batch].add(row)
    out = {}
    for key, own in loans.items():
        out[(*key, "loans")] = len(own)
        out[(*key, "monthly_observations")] = len({m for m in months[key] if m[0] in own})
        out[(*key, "zero_balance_monthly_observations")] = len([r for r in coded[key] if r[0] in own])
    return {k: n for k, n in out.items() if n}


def test_delivered_batches_replace_stored_ones(spark, sf001):
    out, raw = tempfile.mkdtemp(prefix="loanscope-delivery-"), RawTables(spark, sf001)
    loaded = {(agency, r.batch, r.table_name): r.row_count for agency in (FANNIE, FREDDIE)
              for r in jobs.load_agency(raw, out, agency).collect()}
    rows = jobs.load_text_delivery(raw, out).collect()
    first = _contents(spark, out)
    found = {(r.agency_id, r.batch, r.table_name): r.row_count for r in rows}
    delivered = _delivered_counts(raw.loan_file_lines.select("source_file", "line").collect())
    batches = {k[:2] for k in delivered}
    assert {k: n for k, n in found.items() if k[:2] in batches} == delivered
    assert {k: n for k, n in found.items() if k[:2] not in batches} == {
        k: n for k, n in loaded.items() if k[:2] not in batches}
    stored_before = {k[:2] for k in loaded}
    for r in rows:
        key = (r.agency_id, r.batch)
        assert r.action == ("kept" if key not in batches else "replaced" if key in stored_before else "added")
    assert {r.action for r in rows} == {"kept", "replaced", "added"}
    again = jobs.load_text_delivery(raw, out)
    assert {r.action for r in again.collect()} == {"kept", "replaced"}
    assert _contents(spark, out) == first


def test_bad_lines_are_quarantined(spark, sf0001):
    out, raw = tempfile.mkdtemp(prefix="loanscope-delivery-"), RawTables(spark, sf0001)
    broken = ("fannie/2006Q1/Acquisition_2006Q1.txt", 10 ** 6, "a line made up for this test")
    raw.loan_file_lines = raw.loan_file_lines.unionByName(
        spark.createDataFrame([broken], raw.loan_file_lines.schema))
    jobs.load_text_delivery(raw, out)
    bad = storage.read_current(spark, f"{out}/quarantine/loan_file_lines").collect()
    assert broken in [tuple(r) for r in bad]


def test_lookup_files_against_present_tables(spark, sf001):
    found = {r["source_file"]: r for r in queries.load_reference_files(spark, sf001).collect()}
    assert set(found) == set(lookups.FILES)
    raw = RawTables(spark, sf001)
    for name, r in found.items():
        file = lookups.FILES[name]
        present = raw.table(file.table)
        if file.kind:
            present = present.where(F.col("kind") == file.kind)
        assert r.row_count - r.added_count == present.count() - r.removed_count, name
        assert r.row_count == raw.reference_file_lines.where(
            F.col("source_file") == name).count() - bool(file.header)


def test_lookup_changes_by_hand(spark):
    # Lines made up for this test.
    lines = ["state\tyr\tqtr\tindex_nsa", "AA\t2001\t1\t100.0", "AA\t2001\t2\t-", "BB\t2001\t1\t7.50"]
    delivered = spark.createDataFrame([("HPI_PO_state.txt", i, x) for i, x in enumerate(lines)],
                                      "source_file string, line_number bigint, line string")
    present = spark.createDataFrame(
        [("state", "AA", "name", 2001, 1, 100.0), ("state", "AA", None, 2001, 2, 3.0),
         ("state", "CC", None, 2001, 1, 1.0)], lookups.HOUSE_PRICE_QUARTERS)
    rows = lookups.parse_file(delivered, "HPI_PO_state.txt")
    assert [tuple(r) for r in lookups.compare(rows, present, "HPI_PO_state.txt").collect()] == [
        ("HPI_PO_state.txt", "house_price_quarters", 3, 1, 1, 1)]
    line = [("msa_county_mapping.csv", 2, '1,,3,"Some, ""old"" metro",m,,c,County,State,4,5,Central,SS')]
    county = lookups.parse_file(spark.createDataFrame(line, delivered.schema), line[0][0]).first()
    assert (county.cbsa_name, county.msad_code, county.county_fips) == ('Some, "old" metro', None, 5)


def test_small_stores_have_few_buckets(spark, tmp_path):
    assert LoanStore(spark, str(tmp_path), months=lambda: 10).buckets == 1
    assert LoanStore(spark, str(tmp_path), months=lambda: 10**12).buckets == int(
        spark.conf.get("spark.sql.shuffle.partitions"))


def test_large_stores_have_few_files_for_each_batch(spark, tmp_path):
    cores, partitions = spark.sparkContext.defaultParallelism, spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1000")
    try:
        assert LoanStore(spark, str(tmp_path), months=lambda: cores * 10_000_000).buckets == 3 * cores
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
