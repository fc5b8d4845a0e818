"""The command line writes a query's whole result."""

from __future__ import annotations

import os
import tempfile

from loanscope import queries
from loanscope.__main__ import main, query_names


def test_cli_writes_the_query_result(spark, sf0001):
    assert "vintage_report" in query_names() and "_raw" not in query_names()
    out = os.path.join(tempfile.mkdtemp(prefix="loanscope-cli-"), "vintage")
    main(["vintage_report", sf0001, "--out", out])
    written = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert written == sorted(tuple(r) for r in queries.vintage_report(spark, sf0001).collect())
