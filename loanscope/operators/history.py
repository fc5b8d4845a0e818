"""Per-loan summaries of the monthly performance history.

The summaries are plain aggregations: every task first reduces its own
rows per loan (partial aggregation), so only one small record per loan and
task is shuffled, however hot a servicer, metro code or loan is, and copies
of a row collapse before they leave their task.

Top-1-per-group choices are written as ``min``/``max`` over structs, which
order field by field; this replaces ranking windows and keeps the partial
aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanscope.functions.columns import (
    FANNIE, FREDDIE, blank_to_null, code_to_int, month_text_to_date, pack_date_int, unpack_int,
    yyyymm_to_date,
)

LOAN = "loan_sequence_number"


# Serious delinquency rules, judged on the raw status text.
FANNIE_SERIOUS_STATUSES = ("2", "3", "4", "5", "6")  # 2 to 6 months behind
FREDDIE_CURRENT_STATUSES = ("0", "1")  # anything else reported counts


def fannie_is_serious(dq_status: str = "dq_status") -> Column:
    """Fannie: raw status exactly 2 to 6 months behind ('X' and 7+ never)."""
    return F.col(dq_status).isin(*FANNIE_SERIOUS_STATUSES)


def freddie_is_serious(dq_status: str = "dq_status") -> Column:
    """Freddie: any reported status other than 0 or 1 ('R' and 'XX' count)."""
    t = blank_to_null(dq_status)
    return t.isNotNull() & ~t.isin(*FREDDIE_CURRENT_STATUSES)


def freddie_period() -> Column:
    return yyyymm_to_date("reporting_period")


def _first_event(date: Column, code: Column, zb_date: Column, coded: Column) -> Column:
    """Earliest coded month; within it the smallest code (NULL last), then date."""
    return F.min(F.when(coded, F.struct(
        date.alias("date"), code.isNull().alias("code_missing"), code.alias("code"),
        zb_date.isNull().alias("zb_missing"), zb_date.alias("zb_date"))))


def fannie_history(perf: DataFrame) -> DataFrame:
    """One row per Fannie loan number: default month and latest metro code.

    * ``first_serious_dq_date`` earliest month 2-6 months behind
    * ``msa`` metro code of the latest month reporting a non-zero one
      (largest code if that month reports several)

    Both are fixed-width aggregates (the metro pick packs month and code
    into one long), so the summary is a hash aggregation with map-side
    partial results. Every raw row counts, repeats, restatements and orphans
    included.
    """
    msa = F.col("msa")
    packed = F.max(F.when(msa.isNotNull() & (msa != 0), pack_date_int("reporting_period", msa)))
    return perf.groupBy(LOAN).agg(
        F.min(F.when(fannie_is_serious(), F.col("reporting_period"))).alias("first_serious_dq_date"),
        unpack_int(packed).alias("msa"))


def fannie_first_zero_balance(perf: DataFrame) -> DataFrame:
    """Earliest coded month per Fannie loan, as a struct of date, code and date.

    Only coded rows (a small share) enter the struct aggregation.
    """
    coded = perf.where(F.col("zero_balance_code").isNotNull())
    return coded.groupBy(LOAN).agg(_first_event(
        F.col("reporting_period"), code_to_int("zero_balance_code"),
        month_text_to_date("zero_balance_date"), F.lit(True)).alias("first_zero_balance"))


def freddie_first_zero_balance(perf: DataFrame) -> DataFrame:
    """Earliest coded month per Freddie loan (blank codes count as coded)."""
    coded = perf.where(F.col("zero_balance_code").isNotNull())
    return coded.groupBy(LOAN).agg(_first_event(
        freddie_period(), code_to_int("zero_balance_code"),
        yyyymm_to_date("zero_balance_effective_date"), F.lit(True)).alias("first_zero_balance"))


def freddie_history(perf: DataFrame) -> DataFrame:
    """One row per Freddie loan number with its default month (hash aggregation)."""
    return perf.groupBy(LOAN).agg(
        F.min(F.when(freddie_is_serious(), freddie_period())).alias("first_serious_dq_date"))


def first_serious_delinquency(fannie_perf: DataFrame, freddie_perf: DataFrame) -> DataFrame:
    """Each loan's default month: its first seriously delinquent month.

    Loans without a qualifying month get no row. Columns: agency_id,
    loan_sequence_number, first_serious_dq_date.
    """
    fannie = (fannie_perf.where(fannie_is_serious()).groupBy(LOAN)
              .agg(F.min("reporting_period").alias("first_serious_dq_date"))
              .select(F.lit(FANNIE).alias("agency_id"), LOAN, "first_serious_dq_date"))
    freddie = (freddie_perf.where(freddie_is_serious()).groupBy(LOAN)
               .agg(F.min(freddie_period()).alias("first_serious_dq_date"))
               .select(F.lit(FREDDIE).alias("agency_id"), LOAN, "first_serious_dq_date"))
    return fannie.unionByName(freddie)


def latest_msa(fannie_perf: DataFrame) -> DataFrame:
    """Most recent non-null, non-zero metro code per Fannie loan."""
    msa = F.col("msa")
    rows = fannie_perf.where(msa.isNotNull() & (msa != 0))
    return rows.groupBy(LOAN).agg(
        unpack_int(F.max(pack_date_int("reporting_period", msa))).alias("msa"))


def original_servicer(fannie_perf: DataFrame) -> DataFrame:
    """Servicer named in each Fannie loan's earliest month that names one.

    Within that month the smallest name by byte order wins; a missing month counts as
    the earliest. Only the three columns involved are read. They are reduced per loan and
    name first, which needs no sort of the monthly rows.
    """
    servicer = F.col("servicer_name")
    period = F.col("reporting_period")
    named = fannie_perf.where(servicer.isNotNull() & (servicer != "")).groupBy(LOAN, "servicer_name").agg(
        F.when(~F.bool_or(period.isNull()), F.min(period)).alias("reporting_period"))
    return named.groupBy(LOAN).agg(
        F.min(F.struct("reporting_period", "servicer_name")).getField("servicer_name")
        .alias("servicer_name"))


def zero_balance_events(fannie_perf: DataFrame, freddie_perf: DataFrame) -> DataFrame:
    """Every loan-month carrying a zero-balance code, ranked in time order.

    A blank code qualifies (the raw field is not NULL) but becomes a NULL
    code. ``event_rank`` is the dense rank of the month within the loan, so
    rows of one month share a rank. Coded months are rare, so the ranking
    window runs over a small, loan-partitioned set.
    """
    fannie = fannie_perf.where(F.col("zero_balance_code").isNotNull()).select(
        F.lit(FANNIE).alias("agency_id"), LOAN,
        F.col("reporting_period").alias("date"),
        code_to_int("zero_balance_code").alias("zero_balance_code"),
        month_text_to_date("zero_balance_date").alias("zero_balance_date"))
    freddie = freddie_perf.where(F.col("zero_balance_code").isNotNull()).select(
        F.lit(FREDDIE).alias("agency_id"), LOAN,
        freddie_period().alias("date"),
        code_to_int("zero_balance_code").alias("zero_balance_code"),
        yyyymm_to_date("zero_balance_effective_date").alias("zero_balance_date"))
    events = fannie.unionByName(freddie).distinct()
    w = Window.partitionBy("agency_id", LOAN).orderBy("date")
    return events.withColumn("event_rank", F.dense_rank().over(w).cast("int"))


def outcome_columns() -> list[Column]:
    """final_zero_balance_code/date and default date from a history summary."""
    ev = F.col("first_zero_balance")
    return [ev.getField("code").alias("final_zero_balance_code"),
            ev.getField("zb_date").alias("final_zero_balance_date"),
            F.col("first_serious_dq_date")]


def keep_one_row_per_month(df: DataFrame, columns: list[str] | None = None, status: str = "dq_status",
                           upb: str = "current_upb", key: str = LOAN, partitions: int | None = None,
                           small_loans: bool = False) -> DataFrame:
    """Reduce repeated and restated rows to one per loan and month, with lags.

    Identical rows count once; otherwise the row with the highest status
    (unknown lowest), then the larger balance, then the larger known loan
    age, then the most filled-in row is kept, and a hash of the whole row
    breaks any remaining tie, so the choice never depends on arrival
    order. Returns ``columns`` (default all) of the kept row. Adds
    ``previous_upb`` and ``previous_dq_status``: the kept
    values of the same loan exactly one month earlier, NULL when that month
    is absent (no forward filling across gaps).

    Copies collapse in each task before the shuffle. What is left has one row per
    loan and month, so a window over the loan stays small however many rows the
    loan had, and joins by loan number reuse its partitioning. Only what the choice
    and ``columns`` need is shuffled.

    ``key`` may name another column that identifies the loan; the result then has it in
    place of the loan number. With ``partitions``, the rows are left in so many partitions
    by ``key``. If then every loan is known to have few rows, copies included, ``small_loans``
    saves a shuffle and a sort: all rows of a loan go to one task at once.
    """
    cols = [c for c in df.columns if c not in (LOAN, key, "date")]
    kept = cols if columns is None else columns
    ranked = [status, upb] + (["loan_age"] if "loan_age" in cols else [])
    order = [F.col(c) for c in ranked]  # within a struct, NULL ranks lowest
    if set(cols) - set(ranked):  # else rows of equal rank are copies
        filled = sum((F.col(c).isNotNull().cast("int") for c in cols), F.lit(0))
        order += [filled.alias("_f"), F.xxhash64(*(c for c in df.columns if c == LOAN or c != key)).alias("_h")]
    order += [F.col(c) for c in kept if c not in ranked]
    if partitions and small_loans:  # one sort serves the choice and the lags
        months = df.select(key, "date", *order).repartition(partitions, key)
        by_rank = Window.partitionBy(key).orderBy(*months.columns[1:])
        same_month = F.lead("date").over(by_rank).eqNullSafe(F.col("date"))
        months = months.withColumn("_best", ~same_month | F.lead(F.lit(1)).over(by_rank).isNull()).where("_best")
    else:
        picked = df.groupBy(key, "date").agg(F.max(F.struct(*order)).alias("_row"))
        months = picked.select(
            key, "date", *(F.col("_row")[c].alias(c) for c in dict.fromkeys([*kept, status, upb])))
        if partitions:
            months = months.repartition(partitions, key)
    by_month = Window.partitionBy(key).orderBy("date")
    follows = F.add_months(F.lag("date").over(by_month), 1) == F.col("date")
    return months.select(key, "date", *kept, F.when(follows, F.lag(upb).over(by_month)).alias("previous_upb"),
                         F.when(follows, F.lag(status).over(by_month)).alias("previous_dq_status"))


def fannie_monthly_rows(perf: DataFrame) -> DataFrame:
    """Fannie monthly rows typed for the panel (before de-duplication)."""
    dq = F.col("dq_status")
    return perf.select(
        LOAN, F.col("reporting_period").alias("date"), "current_upb",
        F.when(dq == "X", F.lit(None).cast("int")).otherwise(dq.cast("int")).alias("dq_status"),
        "loan_age", "rmm",
        F.col("repurchase_make_whole_proceeds_flag").alias("repurchase_flag"),
        "modification_flag",
        code_to_int("zero_balance_code").alias("zero_balance_code"),
        month_text_to_date("zero_balance_date").alias("zero_balance_date"),
        "current_interest_rate")


def freddie_monthly_rows(perf: DataFrame) -> DataFrame:
    """Freddie monthly rows typed for the panel (before de-duplication)."""
    dq = blank_to_null("dq_status")
    return perf.select(
        LOAN, freddie_period().alias("date"), "current_upb",
        F.when(dq == "R", F.lit(999)).when(dq.isNull() | (dq == "XX"), F.lit(None).cast("int"))
        .otherwise(dq.cast("int")).alias("dq_status"),
        "loan_age", "rmm", "repurchase_flag", "modification_flag",
        code_to_int("zero_balance_code").alias("zero_balance_code"),
        yyyymm_to_date("zero_balance_effective_date").alias("zero_balance_date"),
        "current_interest_rate")


PANEL_COLUMNS = ["loan_sequence_number", "date", "current_upb", "previous_upb",
                 "dq_status", "previous_dq_status", "loan_age", "rmm",
                 "repurchase_flag", "modification_flag", "zero_balance_code",
                 "zero_balance_date", "current_interest_rate"]
