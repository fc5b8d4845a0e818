"""Default-rate reports.

"Cumulative rate" is the original balance of loans that ever defaulted over
all original balance. "Monthly rate" is the defaulted balance of a month
over the balance at risk in it. Every report here is a ratio of sums, so
each is a single aggregation with map-side partial sums; re-aggregations
(by score band, by month) start from the stored sums, never from rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanscope.functions.columns import (
    annualize, bucketize, cpr, ratio, weighted_mean,
)
from loanscope.session import bounded_broadcast

DECIMAL_SUM = "decimal(24,2)"


def _vintages(df: DataFrame, first: int, last: int) -> DataFrame:
    return df.where(F.col("vintage").between(first, last))


def _defaulted_upb():
    return F.when(F.col("first_serious_dq_date").isNotNull(), F.col("original_upb")).otherwise(
        F.lit(0).cast("decimal(14,2)"))


def default_rates_by_vintage(loans: DataFrame, first_vintage: int = 1999,
                             last_vintage: int = 2013) -> DataFrame:
    """Per vintage: loans, balance, defaulted balance and weighted credit profile."""
    return (_vintages(loans, first_vintage, last_vintage).groupBy("vintage").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum("original_upb").cast(DECIMAL_SUM).alias("original_balance"),
        F.sum(_defaulted_upb()).cast(DECIMAL_SUM).alias("defaulted_balance"),
        weighted_mean("credit_score", "original_upb").alias("credit_score"),
        F.stddev_samp(F.col("credit_score").cast("double")).alias("credit_score_sd"),
        weighted_mean("oltv", "original_upb").alias("original_ltv"),
        weighted_mean("ocltv", "original_upb").alias("original_cltv"),
        weighted_mean("dti", "original_upb").alias("dti"),
    ))


def vintage_report(by_vintage: DataFrame) -> DataFrame:
    """Cumulative default rate, volume in billions and score bands per vintage."""
    sd = F.col("credit_score_sd")
    score = F.col("credit_score")
    return by_vintage.select(
        "vintage",
        ratio("defaulted_balance", "original_balance").alias("default_rate"),
        (F.col("original_balance").cast("double") / F.lit(1e9)).alias("volume_billions"),
        score.alias("credit_score"),
        (score + sd).alias("credit_sd_1"),
        (score + 2 * sd).alias("credit_sd_2"),
        (score - sd).alias("credit_sd_n1"),
        (score - 2 * sd).alias("credit_sd_n2"),
    ).orderBy(F.col("vintage").asc_nulls_last())


def _defaulted_previous_weight():
    return F.sum(F.when(F.col("date") == F.col("first_serious_dq_date"),
                        F.col("previous_weight"))).cast(DECIMAL_SUM)


def _at_risk():
    fsd = F.col("first_serious_dq_date")
    return fsd.isNull() | (F.col("date") <= fsd)


def monthly_default_rates_by_bucket(weights: DataFrame, first_vintage: int = 2003,
                                    last_vintage: int = 2011) -> DataFrame:
    """Defaulted and at-risk balance by vintage, score band, rate band and month.

    ``weights`` are loan-months already limited to the report's dates.
    ``defaulted_balance`` sums the previous weight in the default month and
    ``denom`` the previous weight up to it; both stay NULL (not 0) for a
    group without such rows, so groups of post-default months remain.
    """
    return (_vintages(weights, first_vintage, last_vintage).groupBy(
        "vintage",
        bucketize("credit_score", 50).alias("fico_bucket"),
        bucketize("original_interest_rate", "0.5").cast("double").alias("rate_bucket"),
        "date",
    ).agg(
        _defaulted_previous_weight().alias("defaulted_balance"),
        F.sum(F.when(_at_risk(), F.col("previous_weight"))).cast(DECIMAL_SUM).alias("denom"),
    ))


def monthly_rate(defaulted: str = "defaulted_balance", denom: str = "denom"):
    """Sum of defaulted balance over sum of balance at risk (NULLs skipped)."""
    return ratio(F.sum(defaulted), F.sum(denom))


def default_rate_by_month(by_bucket: DataFrame, first_vintage: int = 2003,
                          last_vintage: int = 2007) -> DataFrame:
    """Monthly rate per calendar month, leaving out each vintage's first year."""
    rows = _vintages(by_bucket, first_vintage, last_vintage).where(
        F.year("date") > F.col("vintage"))
    return (rows.groupBy("date").agg(monthly_rate().alias("default_rate"))
            .withColumn("annualized_default_rate", annualize("default_rate"))
            .orderBy("date"))


def default_percent_by_vintage_month(by_bucket: DataFrame) -> DataFrame:
    """Monthly rate per vintage and month with its annual percentage (cpr)."""
    return (by_bucket.groupBy("vintage", "date").agg(monthly_rate().alias("monthly_rate"))
            .withColumn("annual_percent", cpr("monthly_rate")))


PREPAID_CODE = 1  # zero-balance code of a voluntary prepayment


def prepayment_speeds_by_vintage(panel: DataFrame) -> DataFrame:
    """Monthly prepayment speed per vintage: single-month mortality and CPR.

    ``panel`` holds weighted loan-months with their ``zero_balance_code``.
    The prepaid balance of a month is the previous weight of loan-months
    coded as prepaid; the balance at risk is the previous weight of every
    loan-month of the month. ``smm`` is their ratio and ``cpr_percent`` its
    annual equivalent in percent (``cpr``).
    """
    prepaid = F.when(F.col("zero_balance_code") == PREPAID_CODE, F.col("previous_weight"))
    sums = panel.groupBy("vintage", "date").agg(
        F.count(F.when(F.col("zero_balance_code") == PREPAID_CODE, 1)).alias("prepaid_loans"),
        F.sum(prepaid).cast(DECIMAL_SUM).alias("prepaid_balance"),
        F.sum("previous_weight").cast(DECIMAL_SUM).alias("balance"))
    smm = F.coalesce(ratio("prepaid_balance", "balance"),
                     F.when(F.col("balance") > 0, F.lit(0.0)))
    return sums.select("vintage", "date", "prepaid_loans", "prepaid_balance", "balance",
                       smm.alias("smm")).withColumn("cpr_percent", cpr("smm"))


def _of_vintages(loans: DataFrame, vintages) -> DataFrame:
    return loans.where(F.col("vintage").isin(*vintages))


def defaults_by_seller(loans: DataFrame, vintages=(2005, 2006, 2007)) -> DataFrame:
    """Per seller name (byte for byte): loans, balances, weighted score and LTV."""
    return (_of_vintages(loans, vintages).where(F.col("seller_name").isNotNull())
            .groupBy("seller_name").agg(
                F.count(F.lit(1)).alias("loan_count"),
                F.sum("original_upb").cast(DECIMAL_SUM).alias("original_balance"),
                F.sum(_defaulted_upb()).cast(DECIMAL_SUM).alias("defaulted_balance"),
                weighted_mean("credit_score", "original_upb").alias("fico"),
                weighted_mean("oltv", "original_upb").alias("oltv")))


def top_sellers_by_default_rate(by_seller: DataFrame, min_balance: float = 1e10) -> DataFrame:
    """Sellers above a balance threshold ranked by cumulative default rate.

    The ranked set holds one row per large seller, a small set, so the
    global ranking window is cheap.
    """
    rate = ratio("defaulted_balance", "original_balance")
    big = by_seller.where(F.col("original_balance") > F.lit(min_balance)).select(
        "seller_name", "loan_count", rate.alias("default_rate"), "fico", "oltv")
    w = Window.orderBy(F.col("default_rate").desc_nulls_first())
    return (big.withColumn("rank", F.rank().over(w).cast("int"))
            .orderBy("rank", "seller_name"))


def _cumulative(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum("original_upb").cast(DECIMAL_SUM).alias("balance"),
        F.sum(_defaulted_upb()).alias("_defaulted")).select(
        key, "loan_count", "balance", ratio("_defaulted", "balance").alias("default_rate"))


def defaults_by_state(loans: DataFrame, vintages=(2005, 2006, 2007)) -> DataFrame:
    """Per property state: loans, balance and cumulative default rate."""
    return _cumulative(_of_vintages(loans, vintages), "property_state")


def defaults_by_msa(loans: DataFrame, vintages=(2005, 2006, 2007)) -> DataFrame:
    """Per metro code (NULL metro included): loans, balance, cumulative rate."""
    return _cumulative(_of_vintages(loans, vintages), "msa")


# At-risk loan-months for the hazard model and the bucketed tables.

def current_ltv(hpi_now: str = "hpi") -> F.Column:
    """Combined LTV marked to this month's house prices, rounded to 9 places.

    (CLTV, else LTV) x previous weight / original balance x origination HPI
    / this month's HPI, in double; NULL without an origination HPI.
    """
    base = F.coalesce(F.col("ocltv"), F.col("oltv")).cast("double")
    value = (base * F.col("previous_weight").cast("double") / F.col("original_upb").cast("double")
             * F.col("hpi_at_origination") / F.col(hpi_now))
    return F.round(value, 9)


SATO_KINDS = ("market", "spread")


def at_risk_loan_months(weights: DataFrame, monthly_hpi: DataFrame,
                        vintages=(2005, 2006, 2007), sato: str = "market") -> DataFrame:
    """Loan-months up to and including the default month with complete inputs.

    ``weights`` carry the enriched loan attributes and are limited to the
    report's dates. Months without an index value for the loan's index are
    dropped (inner join on the size-checked monthly index table).

    ``analysis_sato`` is what the reports and the model call the spread at
    origination. By default it is the note rate minus the stored spread,
    which is the market rate, as the project's reports have always used it;
    ``sato="spread"`` uses the stored spread itself.
    """
    if sato not in SATO_KINDS:
        raise ValueError(f"sato must be one of {SATO_KINDS}")
    rows = weights.where(F.col("vintage").isin(*vintages) & _at_risk()
                         & F.col("credit_score").isNotNull() & F.col("dti").isNotNull()
                         & F.col("oltv").isNotNull())
    hpi = bounded_broadcast(monthly_hpi.select(F.col("hpi_index_id"), F.col("date"), F.col("hpi")))
    joined = rows.join(hpi, ["hpi_index_id", "date"], "inner")
    value = F.col("original_interest_rate") - F.col("sato") if sato == "market" else F.col("sato")
    return joined.select(
        "*", current_ltv().alias("ccltv"),
        value.cast("decimal(9,4)").alias("analysis_sato"),
        F.when(F.col("date") == F.col("first_serious_dq_date"), 1).otherwise(0).alias("defaulted"))


def loan_level_default_rates(at_risk: DataFrame) -> DataFrame:
    """One row per at-risk loan-month with current LTV and a default flag.

    ``sato`` is the at-risk rows' ``analysis_sato`` (by default the market
    rate at origination, see ``at_risk_loan_months``).
    """
    return at_risk.select(
        "agency_id", "loan_sequence_number", "vintage", "date", "loan_age",
        "credit_score", "ccltv", "dti", F.col("analysis_sato").alias("sato"),
        "loan_purpose", "channel", "defaulted", "previous_weight")




def _bucket_sums():
    return [F.sum(F.when(F.col("defaulted") == 1, F.col("previous_weight")))
            .cast(DECIMAL_SUM).alias("defaulted_balance"),
            F.sum("previous_weight").cast(DECIMAL_SUM).alias("denom")]


BUCKET_COLUMNS = ["credit_score", "ccltv", "dti", "sato", "loan_purpose", "channel",
                  "defaulted_balance", "denom"]


def bucketed_default_rates(at_risk: DataFrame, compact: bool = False) -> DataFrame:
    """Defaulted and at-risk balance by score, current LTV, DTI and rate bands.

    By default groups are the raw score, current-LTV band, raw DTI, note
    rate, raw market rate, purpose and channel, and the output shows the
    band labels, so labels repeat across rows. ``compact=True`` groups on
    the labels themselves, one row per label combination.
    """
    ccltv_label = (F.floor(F.col("ccltv") / 5) * 5).cast("double")
    if compact:
        keys = [bucketize("credit_score", 10).alias("credit_score"),
                ccltv_label.alias("ccltv"), bucketize("dti", 3).alias("dti"),
                bucketize("analysis_sato", "0.1").cast("double").alias("sato"),
                "loan_purpose", "channel"]
        return at_risk.groupBy(*keys).agg(*_bucket_sums()).select(*BUCKET_COLUMNS)
    grouped = at_risk.groupBy(
        "credit_score", ccltv_label.alias("ccltv"), "dti", "original_interest_rate",
        "analysis_sato", "loan_purpose", "channel").agg(*_bucket_sums())
    return grouped.select(
        bucketize("credit_score", 10).alias("credit_score"), "ccltv",
        bucketize("dti", 3).alias("dti"),
        bucketize("analysis_sato", "0.1").cast("double").alias("sato"),
        "loan_purpose", "channel", "defaulted_balance", "denom")


def _rate_by(bucketed: DataFrame, key: str, name: str, min_balance: float) -> DataFrame:
    sums = bucketed.groupBy(F.col(key).alias(name)).agg(
        F.sum("defaulted_balance").alias("_defaulted"),
        F.sum("denom").cast("decimal(34,2)").alias("balance"))
    return (sums.where(F.col("balance") > F.lit(min_balance))
            .select(name, ratio("_defaulted", "balance").alias("default_rate"), "balance")
            .withColumn("annualized_default_rate", annualize("default_rate"))
            .orderBy(F.col(name).asc_nulls_last()))


def default_rate_by_fico(bucketed: DataFrame, min_balance: float = 1e10) -> DataFrame:
    """Monthly and annualized default rate per score band above a balance."""
    return _rate_by(bucketed, "credit_score", "fico_bucket", min_balance)


def default_rate_by_current_ltv(bucketed: DataFrame, min_balance: float = 1e10) -> DataFrame:
    """Monthly and annualized default rate per current-LTV band above a balance."""
    return _rate_by(bucketed, "ccltv", "current_ltv_bucket", min_balance)
