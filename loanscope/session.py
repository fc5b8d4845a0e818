"""Session settings, shared storage and size-checked broadcasts.

Everything here is about running well on a large cluster: adaptive query
execution for runtime re-planning and skew splitting, a shared folder for
checkpoints and written intermediate tables, and broadcasts that happen only
after a dimension's size has been checked.
"""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# SQL settings that can be changed on a running session. They only tune the
# physical plan; no result depends on them.
RUNTIME_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
}

# Rows allowed on the small side of an explicit broadcast. Lookup tables of
# this library (monthly index values, market rates, the county crosswalk,
# the party registry) stay far below it; anything larger is joined by
# shuffle, and adaptive execution may still broadcast it at run time.
MAX_BROADCAST_ROWS = 2_000_000


def _broadcast_limits(spark: SparkSession, measured: bool) -> dict[str, str]:
    """Settings that keep the session's size limit of broadcasts, for ``measured`` sides alone or all."""
    estimates, sizes = "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"
    limit = spark.conf.get(sizes, None) or spark.conf.get(estimates)
    return {sizes: limit, estimates: "-1" if measured else limit}


def tune(spark: SparkSession, measured_broadcasts: bool = False) -> SparkSession:
    """Apply the runtime SQL settings this library relies on.

    With ``measured_broadcasts``, joins without a hint broadcast a side only once its size
    has been measured. Spark's estimates follow the size of compressed files, and monthly
    rows take a hundred times as much memory.
    """
    for key, value in {**RUNTIME_SETTINGS, **_broadcast_limits(spark, measured_broadcasts)}.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # a setting the deployment has locked stays as is
            pass
    return spark


def build_session(master: str = "local[*]", app: str = "loanscope",
                  shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """Create (or get) a session with this library's settings.

    Used by the command line and tests; on a cluster, pass the cluster's own
    session to the library functions instead.
    """
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in {**RUNTIME_SETTINGS, **extra}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return tune(spark)


_LOCAL_FOLDERS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The folder that holds stored tables and checkpoints, the same in every session.

    This is the setting ``spark.checkpoint.dir``, which the driver and all
    executors must reach; it outlives the session, so a later job finds the
    tables an earlier one stored. Only a local session may leave it unset:
    it then gets one fresh folder for its own lifetime. On a cluster a
    missing setting is an error, because a machine's own disk is invisible
    to the other machines.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir") or _LOCAL_FOLDERS.get(sc.applicationId)
    if not folder:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        folder = _LOCAL_FOLDERS[sc.applicationId] = tempfile.mkdtemp(prefix="loanscope-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only if it holds at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap for
    lookup tables. A larger side is returned unhinted and joined by shuffle.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder and continue from the stored copy.

    Used for per-loan tables that feed the large monthly joins: the stored
    copy cuts the lineage (a lost executor recomputes from it, not from the
    raw files) and gives adaptive execution its exact size.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
