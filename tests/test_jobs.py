"""Whole jobs and streams: reruns change nothing, arrival order never matters."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from loanscope import queries


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _split_files(src: str, dest: str, parts: int) -> None:
    """Write the rows of a Parquet file as several files in reversed row order."""
    table = pq.read_table(src)
    n = table.num_rows
    table = table.take(list(range(n - 1, -1, -1)))
    os.makedirs(dest)
    step = (n + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(dest, f"part-{i:03d}.parquet"))


@pytest.mark.parametrize("name", ["build_house_price_index_files", "refresh_analysis_tables"])
def test_whole_jobs_rerun_to_the_same_result(spark, sf0001, name):
    job = getattr(queries, name)
    assert _sorted(job(spark, sf0001)) == _sorted(job(spark, sf0001))


def test_refreshed_tables_equal_their_queries(spark, sf0001):
    from loanscope.sources import storage

    counts = {r["table_name"]: r["row_count"] for r in
              queries.refresh_analysis_tables(spark, sf0001).collect()}
    base = f"{storage.warehouse_dir(spark, sf0001)}/analysis"
    for name, count in counts.items():
        stored = spark.read.parquet(storage.current_version_path(spark, f"{base}/{name}"))
        expected = getattr(queries, name)(spark, sf0001)
        assert stored.count() == count
        assert _sorted(stored.select(*expected.columns)) == _sorted(expected), name
