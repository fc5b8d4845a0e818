"""Versioned table storage on any Hadoop-compatible filesystem.

Plain Parquet folders have no multi-file transaction. Tables that must be
replaced whole are therefore written to a new ``version=N`` folder; Spark's
commit protocol writes ``_SUCCESS`` only after every file is in place, and
readers take the highest committed version. A job that stops part-way
leaves an uncommitted folder that readers ignore, so a rerun is safe.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from loanscope.session import shared_dir

_VERSION = re.compile(r"^version=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def committed_versions(spark: SparkSession, base: str) -> list[int]:
    """Version numbers under ``base`` whose write has committed."""
    out = []
    for name in list_names(spark, base):
        m = _VERSION.match(name)
        if m and exists(spark, f"{base}/{name}/_SUCCESS"):
            out.append(int(m.group(1)))
    return sorted(out)


def current_version_path(spark: SparkSession, base: str) -> str | None:
    versions = committed_versions(spark, base)
    return f"{base}/version={versions[-1]:08d}" if versions else None


def write_new_version(df: DataFrame, base: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as the next version of the table at ``base``; returns its path.

    The new folder number is above every folder present, committed or not,
    so an interrupted earlier attempt is never reused. The rows are written to a
    folder of their own and renamed when complete, so two jobs never share one.
    """
    spark = df.sparkSession
    taken = [int(m.group(1)) for m in (_VERSION.match(n) for n in list_names(spark, base)) if m]
    number = max(taken) + 1 if taken else 1
    written = f"{base}/_writing-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists").format(fmt)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save(written)
    fs, source, jvm = _fs(spark, written)
    while True:  # another job may have taken the number while this one wrote
        target = jvm.org.apache.hadoop.fs.Path(f"{base}/version={number:08d}")
        if not fs.exists(target) and fs.rename(source, target):
            return f"{base}/version={number:08d}"
        number += 1


def read_current(spark: SparkSession, base: str, schema=None) -> DataFrame | None:
    path = current_version_path(spark, base)
    if path is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def warehouse_dir(spark: SparkSession, root: str) -> str:
    """The folder of tables built from the raw tables under ``root``.

    It lies under the shared folder and is named after the input folder, so
    different inputs never share tables and every session finds the tables of
    earlier ones. A path without a scheme is resolved by Hadoop's default
    filesystem, never by the working directory of this process alone.
    """
    fs, path, _ = _fs(spark, root)
    tag = hashlib.sha1(fs.makeQualified(path).toString().encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/loanscope-warehouse-{tag}"
