"""Loan enrichment: house price index choice, origination HPI, spread.

Each enrichment is a left join of the loan table to a small, fixed-size
lookup (index catalogue, monthly index values, market rates). The lookups
are broadcast after a row-count check, so the loan table is never
shuffled for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.operators.hpi import NATIONAL_ID
from loanscope.session import bounded_broadcast

SHORT_TERM_MONTHS = 180  # terms up to this use the 15-year market rate


def select_hpi_index(loans: DataFrame, catalog: DataFrame, state_ids: DataFrame) -> DataFrame:
    """Add ``hpi_index_id``: metro series, else state series, else national.

    The metro series qualifies if the catalogue has the loan's metro code
    and the month before first payment is strictly after the series' first
    month. A NULL metro or first payment fails that test; a state without
    a series falls to the national index. This picks an index, not a value.
    """
    metros = bounded_broadcast(catalog.select(F.col("id").alias("_metro_id"),
                                              F.col("first_date").alias("_metro_first")))
    states = bounded_broadcast(state_ids.select(F.col("state").alias("_state"),
                                                F.col("id").alias("_state_id")))
    cond = ((F.col("msa") == F.col("_metro_id"))
            & (F.add_months(F.col("first_payment_date"), -1) > F.col("_metro_first")))
    out = (loans.join(metros, cond, "left")
           .join(states, F.col("property_state") == F.col("_state"), "left"))
    return out.select(*loans.columns, F.coalesce("_metro_id", "_state_id", F.lit(NATIONAL_ID))
                      .cast("int").alias("hpi_index_id"))


def hpi_at_origination(loans: DataFrame, monthly_hpi: DataFrame) -> DataFrame:
    """Add ``hpi_at_origination``: the chosen index two months before first payment.

    Exact month only: no fallback to another month or index.
    """
    hpi = bounded_broadcast(monthly_hpi.select(
        F.col("hpi_index_id").alias("_hid"), F.col("date").alias("_hdate"),
        F.col("hpi").alias("hpi_at_origination")))
    cond = ((F.col("hpi_index_id") == F.col("_hid"))
            & (F.add_months(F.col("first_payment_date"), -2) == F.col("_hdate")))
    return loans.join(hpi, cond, "left").select(*loans.columns, "hpi_at_origination")


def spread_at_origination(loans: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``sato``: note rate minus the zero-point market rate at origination.

    The market month is two months before first payment; terms up to 180
    months use the 15-year rate, others (and a NULL term) the 30-year rate.
    Exact decimal arithmetic.
    """
    r = bounded_broadcast(rates.select(
        F.col("month").alias("_month"), F.col("zero_point_rate_30_year").alias("_r30"),
        F.col("zero_point_rate_15_year").alias("_r15")))
    joined = loans.join(r, F.add_months(F.col("first_payment_date"), -2) == F.col("_month"), "left")
    market = F.when(F.col("original_loan_term") <= SHORT_TERM_MONTHS, F.col("_r15")).otherwise(F.col("_r30"))
    return joined.select(*loans.columns,
                         (F.col("original_interest_rate") - market).cast("decimal(8,4)").alias("sato"))


def enrich_loans(loans: DataFrame, catalog: DataFrame, state_ids: DataFrame,
                 monthly_hpi: DataFrame, rates: DataFrame) -> DataFrame:
    """All three enrichments on a loan table in the unified layout."""
    chosen = select_hpi_index(loans, catalog, state_ids)
    return spread_at_origination(hpi_at_origination(chosen, monthly_hpi), rates)
