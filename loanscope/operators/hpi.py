"""House price index series: quarterly layouts to monthly values.

Four quarterly layouts (national, state, metro purchase-only, metro
all-transactions) are stacked into one series table with integer ids:
0 national, 1.. states in code order, metro codes for metros. Each series
is then interpolated to months, log-linearly between quarter-end points.

A series has a few hundred points at most, so the per-series window and
the month expansion are bounded per key and run on executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanscope.session import bounded_broadcast

# Series type names of the combined table, one per quarterly layout.
TYPE_NATIONAL = "National"
TYPE_STATE = "State"
TYPE_METRO_PURCHASE_ONLY = "MSA Purchase Only"
TYPE_METRO_ALL_TRANSACTIONS = "MSA Purchase and Refi"

NATIONAL_AREA = "USA"  # the national layout also lists census divisions
NATIONAL_ID = 0

COMBINED_COLUMNS = ["id", "name", "yr", "qtr", "index_nsa", "type"]


def state_index_ids(quarters: DataFrame) -> DataFrame:
    """State series ids: rank of the state code in byte order, from 1.

    Ranks the distinct state codes (a few dozen rows) in one window.
    """
    states = quarters.where(F.col("kind") == "state").select(F.col("area").alias("state")).distinct()
    return states.select("state", F.dense_rank().over(Window.orderBy("state")).cast("int").alias("id"))


def combined_quarterly_hpi(quarters: DataFrame) -> DataFrame:
    """Stack the four quarterly layouts into (id, name, yr, qtr, index_nsa, type).

    All-transactions metro rows are kept only when they have a value and the
    metro has no purchase-only series. Repeated input rows stay repeated.
    """
    q = quarters
    national = q.where((F.col("kind") == "national") & (F.col("area") == NATIONAL_AREA)).select(
        F.lit(NATIONAL_ID).alias("id"), F.lit(NATIONAL_AREA).alias("name"), "yr", "qtr",
        "index_nsa", F.lit(TYPE_NATIONAL).alias("type"))
    ids = bounded_broadcast(state_index_ids(q), 10_000)
    states = (q.where(F.col("kind") == "state").join(ids, F.col("area") == F.col("state"))
              .select("id", F.col("area").alias("name"), "yr", "qtr", "index_nsa",
                      F.lit(TYPE_STATE).alias("type")))
    po = q.where(F.col("kind") == "metro_purchase_only")
    purchase_only = po.select(
        F.col("area").cast("int").alias("id"), F.col("area_name").alias("name"), "yr", "qtr",
        "index_nsa", F.lit(TYPE_METRO_PURCHASE_ONLY).alias("type"))
    po_areas = po.select("area").distinct()
    all_tx = (q.where((F.col("kind") == "metro_all_transactions") & F.col("index_nsa").isNotNull())
              .join(po_areas, "area", "left_anti")
              .select(F.col("area").cast("int").alias("id"), F.col("area_name").alias("name"),
                      "yr", "qtr", "index_nsa", F.lit(TYPE_METRO_ALL_TRANSACTIONS).alias("type")))
    return national.unionByName(states).unionByName(purchase_only).unionByName(all_tx)


def _quarter_points(combined: DataFrame) -> DataFrame:
    """One point per series and quarter-end month, logs averaged.

    The month index is 12 x year + month - 1, so quarter q ends at
    12 x yr + 3q - 1. A value <= 0 has no logarithm and stops the job.
    """
    v = F.col("index_nsa")
    checked = F.when(v > 0, F.log(v)).otherwise(
        F.raise_error(F.concat(F.lit("house price index must be positive, got "),
                               v.cast("string"))).cast("double"))
    pts = combined.where(v.isNotNull()).select(
        F.col("id").alias("hpi_index_id"),
        (F.col("yr") * 12 + F.col("qtr") * 3 - 1).alias("m"),
        v, checked.alias("log_v"))
    return pts.groupBy("hpi_index_id", "m").agg(
        F.avg("log_v").alias("log_v"),
        F.min("index_nsa").alias("_lo"), F.max("index_nsa").alias("_hi"))


def monthly_house_price_index(combined: DataFrame) -> DataFrame:
    """Monthly (hpi_index_id, date, hpi) by log-linear interpolation.

    Every month from a series' first to its last point gets a value; gaps
    between points are spanned, nothing is extrapolated, and a point's month
    keeps the point's value. A single-point series gives one row.
    """
    pts = _quarter_points(combined)
    w = Window.partitionBy("hpi_index_id").orderBy("m")
    nxt = pts.select("*", F.lead("m").over(w).alias("m_next"),
                     F.lead("log_v").over(w).alias("log_next"))
    months = nxt.select(
        "*", F.explode(F.sequence(F.col("m"), F.coalesce(F.col("m_next") - 1, F.col("m"))))
        .alias("month"))
    step = (F.col("month") - F.col("m")) / (F.col("m_next") - F.col("m"))
    at_point = F.col("month") == F.col("m")
    point_value = F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).otherwise(F.exp("log_v"))
    hpi = F.when(at_point, point_value).otherwise(
        F.exp(F.col("log_v") + (F.col("log_next") - F.col("log_v")) * step))
    return months.select(
        "hpi_index_id",
        F.make_date(F.floor(F.col("month") / 12).cast("int"),
                    (F.pmod(F.col("month"), F.lit(12)) + 1).cast("int"), F.lit(1)).alias("date"),
        hpi.alias("hpi"))


def house_price_index_catalog(combined: DataFrame) -> DataFrame:
    """One row per monthly series: id, name, type and first month.

    Name and type are those of the series' earliest quarter (smallest name
    on a tie); the first month is the first point's quarter-end month.
    """
    rows = combined.where(F.col("index_nsa").isNotNull())
    first = rows.groupBy("id").agg(
        F.min(F.struct("yr", "qtr", "name", "type")).alias("_first"),
        F.min(F.col("yr") * 12 + F.col("qtr") * 3 - 1).alias("_m"))
    return first.select(
        "id", F.col("_first.name").alias("name"), F.col("_first.type").alias("type"),
        F.make_date(F.floor(F.col("_m") / 12).cast("int"),
                    (F.pmod(F.col("_m"), F.lit(12)) + 1).cast("int"), F.lit(1)).alias("first_date"))
