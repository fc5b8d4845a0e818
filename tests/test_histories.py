"""Reports that follow loans over time, and delivered files, against plain recomputations."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loanscope import queries
from loanscope.sources import deliveries
from loanscope.sources.raw import RawTables
from conftest import data_dir


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_dir(), request.param)


def test_delivered_lines_are_typed_or_bad(spark):
    # Lines made up for the test: good, cut short, a letter in a number, too many decimals.
    tail = "|" * 27
    path = "fannie/2006Q1/Performance_2006Q1.txt"
    lines = ["1|04/01/2006||6.5|100.10" + "|" * 26, "1|04/01/2006|", "1|04/01/2006||x|" + tail[1:],
             "1|04/01/2006||6.5|100.123" + "|" * 26, "1|13/01/2006||6.5|1" + "|" * 26]
    rows = deliveries.parse_lines(spark.createDataFrame(
        [(path, i, line) for i, line in enumerate(lines)], "source_file string, line_number bigint, "
        "line string"), "fannie_performance").orderBy("line_number").collect()
    assert [r["bad"] for r in rows] == [False, True, True, True, True]
    assert str(rows[0]["reporting_period"]) == "2006-04-01" and rows[0]["servicer_name"] is None


def test_round_trip_pairs_each_row_once(spark, folder):
    found = {r["source_file"]: r for r in queries.raw_file_round_trip(spark, folder).collect()}
    lines = RawTables(spark, folder).loan_file_lines
    assert {f: r["line_count"] for f, r in found.items()} == {
        r["source_file"]: r["count"] for r in lines.groupBy("source_file").count().collect()}
    table = Counter(tuple(x or None for x in r) for r in
                    RawTables(spark, folder).harp_mapping.collect())
    path = next(f for f in found if f.endswith("Loan_Mapping.txt"))
    given = Counter(tuple(x or None for x in r["line"].split(",")) for r in
                    lines.where(F.col("source_file") == path).collect())
    assert found[path]["matching_rows"] == sum((table & given).values())
    for r in found.values():
        assert r["line_count"] - r["bad_lines"] == r["matching_rows"] + r["file_only"]
        assert r["table_rows"] == r["matching_rows"] + r["table_only"]
