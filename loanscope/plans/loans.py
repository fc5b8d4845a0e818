"""Loan-level and loan-month tables shared by the reports.

``unified_loan_attributes`` puts both agencies' loans into one layout;
``loan_month_weights`` attaches each loan-month's balance weights. Both are
built per agency and then stacked: monthly rows are reduced per (loan,
month) first, and only the reduced panel is joined to the loans by loan
number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.functions.columns import FANNIE, FREDDIE
from loanscope.session import materialize
from loanscope.operators.conform import (
    LOAN_ATTRIBUTE_COLUMNS, distinct_fannie_acquisition, fannie_loan_core,
    freddie_loan_core,
)
from loanscope.operators.history import (
    LOAN, PANEL_COLUMNS, fannie_first_zero_balance, fannie_history, fannie_monthly_rows,
    freddie_first_zero_balance, freddie_history, freddie_monthly_rows, keep_one_row_per_month,
    outcome_columns,
)


def _as_date(d) -> dt.date | None:
    if d is None or isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def fannie_loan_attributes(acq: DataFrame, perf: DataFrame) -> DataFrame:
    """Fannie loans in the unified layout: metro and default month from history."""
    hist = fannie_history(perf).select(LOAN, "msa", "first_serious_dq_date")
    return fannie_loan_core(acq).join(hist, LOAN, "left").select(*LOAN_ATTRIBUTE_COLUMNS)


def freddie_loan_attributes(orig: DataFrame, perf: DataFrame) -> DataFrame:
    """Freddie loans in the unified layout: default month from history."""
    hist = freddie_history(perf).select(LOAN, "first_serious_dq_date")
    return freddie_loan_core(orig).join(hist, LOAN, "left").select(*LOAN_ATTRIBUTE_COLUMNS)


def unified_loan_attributes(fannie_acq: DataFrame, fannie_perf: DataFrame,
                            freddie_orig: DataFrame, freddie_perf: DataFrame) -> DataFrame:
    """Both agencies' loans: terms, scores, ratios, geography, seller, default date.

    One row per agency and origination loan number. Placeholder values such
    as a 9999 score stay as published.
    """
    return (fannie_loan_attributes(fannie_acq, fannie_perf)
            .unionByName(freddie_loan_attributes(freddie_orig, freddie_perf)))


def loan_outcomes(fannie_acq: DataFrame, fannie_perf: DataFrame,
                  freddie_orig: DataFrame, freddie_perf: DataFrame) -> DataFrame:
    """Every loan with its first zero-balance code and date and its default month."""
    fannie = (distinct_fannie_acquisition(fannie_acq).select(LOAN)
              .join(fannie_history(fannie_perf), LOAN, "left")
              .join(fannie_first_zero_balance(fannie_perf), LOAN, "left")
              .select(F.lit(FANNIE).alias("agency_id"), LOAN, *outcome_columns()))
    freddie = (freddie_orig.select(LOAN)
               .join(freddie_history(freddie_perf), LOAN, "left")
               .join(freddie_first_zero_balance(freddie_perf), LOAN, "left")
               .select(F.lit(FREDDIE).alias("agency_id"), LOAN, *outcome_columns()))
    return fannie.unionByName(freddie)


def with_month_before(rows: DataFrame, start, end) -> DataFrame:
    """Keep monthly rows that can matter for dates in [start, end].

    The month before ``start`` stays so that the first month in range still
    finds its predecessor. Applied before the shuffle, so rows outside the
    range never leave their scan task.
    """
    start, end = _as_date(start), _as_date(end)
    if start is not None:
        first = dt.date(start.year - (start.month == 1), (start.month - 2) % 12 + 1, 1)
        rows = rows.where(F.col("date") >= F.lit(first))
    if end is not None:
        rows = rows.where(F.col("date") <= F.lit(end))
    return rows


def in_range(df: DataFrame, start, end) -> DataFrame:
    start, end = _as_date(start), _as_date(end)
    if start is not None:
        df = df.where(F.col("date") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("date") <= F.lit(end))
    return df


def fannie_monthly_panel(acq: DataFrame, perf: DataFrame) -> DataFrame:
    """Fannie loan-month panel of loans in the acquisition table.

    Rows of unknown loans are dropped; repeated and restated rows reduce to
    one per month; previous balance and status come from exactly one month
    earlier. A NULL balance stays NULL.
    """
    loans = distinct_fannie_acquisition(acq).select(LOAN)
    panel = keep_one_row_per_month(fannie_monthly_rows(perf))
    return panel.join(loans, LOAN, "left_semi").select(*PANEL_COLUMNS)


def freddie_monthly_panel(orig: DataFrame, perf: DataFrame) -> DataFrame:
    """Freddie loan-month panel of loans in the origination table.

    The previous balance is the raw one; afterwards a NULL current balance
    is filled with the loan's original balance.
    """
    loans = orig.select(LOAN, F.col("original_upb").alias("_original_upb"))
    panel = keep_one_row_per_month(freddie_monthly_rows(perf)).join(loans, LOAN, "inner")
    return (panel.withColumn("current_upb", F.coalesce("current_upb", "_original_upb"))
            .select(*PANEL_COLUMNS))


WEIGHT_COLUMNS = ["agency_id", "loan_sequence_number", "date", "loan_age", "vintage",
                  "credit_score", "original_interest_rate", "original_upb",
                  "first_serious_dq_date", "current_weight", "previous_weight"]


def weighted_panel(attributes: DataFrame, fannie_perf: DataFrame, freddie_perf: DataFrame,
                   start=None, end=None, extra_row_columns=()) -> DataFrame:
    """Loan-months of the loans in ``attributes`` with their balance weights.

    ``attributes`` is a loan table in the unified layout (it may carry more
    columns; they are kept). Each agency's monthly rows are joined to its
    loans, reduced to one row per month and lagged on one partitioning by
    loan number. ``current_weight`` is the balance, else the original
    balance; ``previous_weight`` the previous month's balance, else the
    original balance, so first months and months after a gap or a NULL
    balance weigh the original balance. Rows are reduced per loan and month
    before the join, so the join sees at most one row per loan-month. ``extra_row_columns`` keeps more
    typed monthly columns (such as ``zero_balance_code``) from the kept
    row. ``start``/``end`` restrict the
    dates, filtering the monthly rows before the shuffle. The loan table is
    checkpointed first, so the monthly join reads a stored per-loan table.
    """
    attributes = materialize(attributes)
    out = []
    for agency, perf, rows_of in ((FANNIE, fannie_perf, fannie_monthly_rows),
                                  (FREDDIE, freddie_perf, freddie_monthly_rows)):
        loans = attributes.where(F.col("agency_id") == agency)
        rows = with_month_before(rows_of(perf), start, end).select(
            LOAN, "date", "current_upb", "dq_status", "loan_age", *extra_row_columns)
        panel = in_range(keep_one_row_per_month(rows), start, end).join(loans, LOAN, "inner")
        filled = F.coalesce("current_upb", "original_upb")
        out.append(panel.select(
            *[c for c in panel.columns
              if c not in ("current_upb", "previous_upb", "dq_status", "previous_dq_status")],
            filled.alias("current_weight"),
            F.coalesce("previous_upb", "original_upb").alias("previous_weight")))
    return out[0].unionByName(out[1])


def loan_month_weights(fannie_acq: DataFrame, fannie_perf: DataFrame,
                       freddie_orig: DataFrame, freddie_perf: DataFrame,
                       start=None, end=None) -> DataFrame:
    """Both agencies' loan-months with loan attributes and balance weights."""
    attrs = unified_loan_attributes(fannie_acq, fannie_perf, freddie_orig, freddie_perf)
    return weighted_panel(attrs, fannie_perf, freddie_perf, start, end).select(*WEIGHT_COLUMNS)
