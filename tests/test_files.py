"""File readers: writing the tables in the published layouts and reading them back."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from loanscope.sources import files


def _text(v, date_format="%Y-%m-%d"):
    if v is None:
        return ""
    if isinstance(v, dt.date):
        return v.strftime(date_format)
    return str(v)


def _write_pipe(path, rows, columns, date_format="%Y-%m-%d"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        for r in rows:
            fh.write("|".join(_text(r[c], date_format) for c in columns) + "\n")


def _norm(v):
    if v == "":
        return None
    if isinstance(v, Decimal):
        return float(v)
    return v


def _same(a_rows, b_rows, columns):
    left = sorted((tuple(_norm(r[c]) for c in columns) for r in a_rows), key=repr)
    right = sorted((tuple(_norm(r[c]) for c in columns) for r in b_rows), key=repr)
    assert left == right


@pytest.fixture(scope="module")
def published(sf0001):
    """The smallest tables written as the agencies publish them (made up for the test)."""
    root = tempfile.mkdtemp(prefix="loanscope-files-")
    tables = {n: pq.read_table(f"{sf0001}/{n}.parquet").to_pylist() for n in
              ("fannie_acquisition", "fannie_performance", "freddie_origination",
               "freddie_performance")}
    acq_cols = [f.name for f in files.FANNIE_ACQUISITION_FILE.fields]
    by_file = {}
    for r in tables["fannie_acquisition"]:
        by_file.setdefault(r["source_file"], []).append(r)
    batch_of_loan = {}
    for path, rows in by_file.items():
        _write_pipe(os.path.join(root, path), rows, acq_cols)
        for r in rows:
            batch_of_loan[r["loan_sequence_number"]] = path
    perf_cols = [f.name for f in files.FANNIE_PERFORMANCE_FILE.fields]
    perf_by_file = {}
    for r in tables["fannie_performance"]:
        src = batch_of_loan.get(r["loan_sequence_number"], "fannie/1999Q1/Acquisition_1999Q1.txt")
        perf_by_file.setdefault(src.replace("Acquisition", "Performance"), []).append(r)
    for path, rows in perf_by_file.items():
        _write_pipe(os.path.join(root, path), rows, perf_cols, "%m/%d/%Y")
    orig_by_file = {}
    for r in tables["freddie_origination"]:
        orig_by_file.setdefault(r["source_file"], []).append(r)
    freddie_batch = {}
    for path, rows in orig_by_file.items():
        harp = "harp" in path
        cols = [f.name for f in (files.FREDDIE_HARP_ORIGINATION_FILE if harp
                                 else files.FREDDIE_ORIGINATION_FILE).fields]
        _write_pipe(os.path.join(root, path), rows, cols)
        for r in rows:
            freddie_batch[r["loan_sequence_number"]] = path
    fperf_cols = [f.name for f in files.FREDDIE_PERFORMANCE_FILE.fields]
    fperf_by_file = {}
    for r in tables["freddie_performance"]:
        src = freddie_batch.get(r["loan_sequence_number"],
                                "freddie/historical_data1_Q11999/historical_data1_Q11999.txt")
        if "harp" in src:
            target = src.replace("harp_historical_data1.txt", "harp_historical_data1_time.txt")
        else:
            target = src.replace("historical_data1_Q", "historical_data1_time_Q").replace(
                "historical_data1_time_Q", "historical_data1_Q", 1)
        fperf_by_file.setdefault(target, []).append(r)
    for path, rows in fperf_by_file.items():
        _write_pipe(os.path.join(root, path), rows, fperf_cols)
    return root, tables


def test_fannie_files_round_trip(spark, published):
    root, tables = published
    acq = files.scan_batches(spark, root, "fannie", "origination").collect()
    _same(acq, tables["fannie_acquisition"], [f.name for f in files.FANNIE_ACQUISITION_FILE.fields]
          + ["source_file"])
    perf = files.scan_batches(spark, root, "fannie", "performance").collect()
    _same(perf, tables["fannie_performance"], [f.name for f in files.FANNIE_PERFORMANCE_FILE.fields])


def test_freddie_files_round_trip(spark, published):
    root, tables = published
    orig = files.scan_batches(spark, root, "freddie", "origination").collect()
    cols = [f.name for f in files.FREDDIE_HARP_ORIGINATION_FILE.fields] + ["source_file"]
    _same(orig, tables["freddie_origination"], cols)
    perf = files.scan_batches(spark, root, "freddie", "performance").collect()
    _same(perf, tables["freddie_performance"], [f.name for f in files.FREDDIE_PERFORMANCE_FILE.fields])


def test_malformed_row_stops_the_read(spark):
    root = tempfile.mkdtemp(prefix="loanscope-bad-")
    path = os.path.join(root, "bad.txt")
    with open(path, "w") as fh:
        fh.write("F1|not-a-date|x\n")  # made-up broken row for the test
    with pytest.raises(Exception):
        files.read_fannie_performance(spark, path).collect()


def test_quarterly_layouts(spark):
    root = tempfile.mkdtemp(prefix="loanscope-hpi-")
    with open(os.path.join(root, "metro_at.txt"), "w") as fh:
        fh.write("Atlanta\t12060\t2006\t1\t150.5\t1.0\n")
        fh.write("Atlanta\t12060\t2006\t2\t-\t-\n")
    with open(os.path.join(root, "state.txt"), "w") as fh:
        fh.write("state\tyr\tqtr\tindex_nsa\nGA\t2006\t1\t300.0\n")
    at = files.read_quarterly_hpi(spark, os.path.join(root, "metro_at.txt"),
                                  "metro_all_transactions").collect()
    assert [(r["area"], r["qtr"], r["index_nsa"]) for r in sorted(at, key=lambda r: r["qtr"])] == [
        ("12060", 1, 150.5), ("12060", 2, None)]
    st = files.read_quarterly_hpi(spark, os.path.join(root, "state.txt"), "state").first()
    assert (st["kind"], st["area"], st["yr"], st["index_nsa"]) == ("state", "GA", 2006, 300.0)
