"""Stored loans, their months and loss events, in batches that are replaced as a whole.

A load writes its batches to new folders and then commits a new manifest, a short
list of the folder that holds each batch at present. Readers follow the manifest, so
they see all of a load or nothing, a batch that has become empty is no longer
listed, and a load that stops part-way leaves no trace but unused files.

All three tables are stored in the same number of buckets by loan id. Spark joins
months to their loans bucket by bucket, without a shuffle of either.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.functions.columns import FANNIE, FREDDIE
from loanscope.sources import storage
from loanscope.sources.schemas import FACT_TABLES

KEYS = "agency_id int, batch string"
# Every batch has a file in every bucket, and files cost time. Small stores need few buckets,
# and large ones, once all cores have work, no more than keep a task's months in memory.
BUCKET_MONTHS = 1_000_000
FULL_BUCKET_MONTHS = 4_000_000


class Part(NamedTuple):
    """One batch of one table: its rows lie under ``folder``."""

    agency_id: int
    batch: str
    table_name: str
    row_count: int
    folder: str
    buckets: int


PART = f"{KEYS}, table_name string, row_count bigint, folder string, buckets int"


def quoted(text: str) -> str:
    """``text`` as a string of SQL."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class LoanStore:
    """The stored tables under ``path``. ``buckets`` and ``months`` count only for the first load.

    By default there is a bucket for each million of the ``months`` to be stored, up to one
    per core; beyond that, each core gets another bucket once they hold four million
    each. There are never more buckets than shuffle partitions.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None,
                 months: Callable[[], int] | None = None):
        self.spark, self.path = spark, path.rstrip("/")
        known = {p.buckets for p in self.parts()}
        if len(known) > 1:
            raise ValueError(f"batches under {path} have different numbers of buckets: {sorted(known)}")
        self.buckets = next(iter(known), buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
        if months and not (known or buckets):
            count, cores = months(), spark.sparkContext.defaultParallelism
            self.buckets = min(self.buckets, 1 + count // BUCKET_MONTHS,
                               cores * (1 + count // (cores * FULL_BUCKET_MONTHS)))

    def parts(self) -> list[Part]:
        """All batches with rows, from the present manifests."""
        found = [storage.read_current(self.spark, self._manifest(a), PART) for a in (FANNIE, FREDDIE)]
        return sorted(Part(*row) for df in found if df is not None for row in df.collect())

    def _manifest(self, agency: int) -> str:
        return f"{self.path}/manifest/agency={agency}"

    def write(self, rows: DataFrame, table: str, in_buckets: bool = False) -> str:
        """Store rows for a later ``commit``; returns their folder.

        ``rows`` need the table's columns, ``agency_id`` and ``batch``. They are shuffled by
        loan id, unless they are ``in_buckets`` partitions by it already.
        """
        folder, name = f"{self.path}/{table}/{uuid.uuid4().hex}", f"writing_{uuid.uuid4().hex}"
        typed = rows.select(*(F.col(c).cast(kind).alias(c) for c, kind in (
            column.split() for column in f"{FACT_TABLES[table]}, {KEYS}".split(", "))))
        dealt = typed if in_buckets else typed.repartition(self.buckets, "loan_id")
        (dealt.write.format("parquet").option("path", folder)
         .partitionBy("agency_id", "batch").bucketBy(self.buckets, "loan_id").sortBy("loan_id")
         .saveAsTable(name))  # Spark writes buckets for named tables only
        self.spark.sql(f"DROP TABLE {name}")  # the files stay
        return folder

    def read(self, folder: str, table: str) -> DataFrame:
        """The rows that one ``write`` stored."""
        return self.spark.read.schema(f"{FACT_TABLES[table]}, {KEYS}").parquet(folder)

    def commit(self, agency: int, folders: dict[str, str], batches: list[str] | None) -> list[Part]:
        """Replace ``batches`` (None: all) of one agency by what ``folders`` hold, by table.

        Tables without a folder stay as they are; the others change at once. Returns the
        new parts.
        """
        new = [Part(agency, r["batch"], table, r["count"], folder, self.buckets)
               for table, folder in folders.items()
               for r in self.read(folder, table).groupBy("batch").count().collect()]
        kept = [p for p in self.parts() if p.agency_id == agency and (
            p.table_name not in folders or batches is not None and p.batch not in batches)]
        storage.write_new_version(self.spark.createDataFrame(kept + new, PART).coalesce(1),
                                  self._manifest(agency))
        return sorted(new)

    def database(self) -> str:
        """The name under which ``register`` opens this store by default."""
        return f"loans_{hashlib.sha1(self.path.encode()).hexdigest()[:12]}"

    def register(self, database: str | None = None) -> str:
        """Open the tables to SQL in ``database`` as they are now, and return its name.

        Registering again after a load shows the new state.
        """
        database = database or self.database()
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {quoted(self.path + '/sql')}")
        parts = self.parts()
        for table, columns in FACT_TABLES.items():
            name = f"{database}.{table}"
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self.spark.sql(f"CREATE TABLE {name} ({columns}, {KEYS}) USING parquet "
                           f"PARTITIONED BY (agency_id, batch) CLUSTERED BY (loan_id) SORTED BY (loan_id) "
                           f"INTO {self.buckets} BUCKETS LOCATION {quoted(f'{self.path}/{table}')}")
            own = " ".join(
                f"PARTITION (agency_id = {p.agency_id}, batch = {quoted(p.batch)}) LOCATION "
                + quoted(f"{p.folder}/agency_id={p.agency_id}/batch={p.batch}")
                for p in parts if p.table_name == table)
            if own:
                self.spark.sql(f"ALTER TABLE {name} ADD {own}")
        return database
