"""Conform each agency's raw origination rows into the shared loan layout.

Fannie and Freddie publish the same facts in different layouts: month text
as ``MM/YYYY`` or ``YYYYMM``, ratios as decimals or digit text, and
different code sets. These functions normalize one raw table each; they
are narrow transformations (no shuffle) except for the de-duplication of
Fannie's repeated acquisition records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.functions.columns import (
    FANNIE, FREDDIE, digits_to_int, month_text_to_date, round_half_away,
    yyyymm_to_date,
)

# Batch of a raw file: the quarter in its path ('2006Q1' folders for Fannie,
# 'Q12006' names for Freddie) or 'HARP' for an agency's HARP file.
_YEAR_QUARTER = r"(?:19|20)[0-9]{2}Q[1-4]"
_QUARTER_YEAR = r"Q[1-4](?:19|20)[0-9]{2}"


def is_harp_file(source_file) -> F.Column:
    """True for an agency's HARP file (the path names HARP in any case)."""
    return F.lower(F.col(source_file) if isinstance(source_file, str) else source_file).contains("harp")


def batch_of(source_file: str = "source_file") -> F.Column:
    """Batch name ``YYYYQn`` from a raw file path, or ``HARP``."""
    path = F.col(source_file)
    year_first = F.regexp_extract(path, _YEAR_QUARTER, 0)
    quarter_first = F.regexp_extract(path, _QUARTER_YEAR, 0)
    return (F.when(is_harp_file(path), F.lit("HARP"))
            .when(year_first != "", year_first)
            .when(quarter_first != "", F.concat(F.substring(quarter_first, 3, 4), F.lit("Q"),
                                                F.substring(quarter_first, 2, 1))))


def distinct_fannie_acquisition(acq: DataFrame) -> DataFrame:
    """One row per Fannie loan number.

    Repeated acquisition records are identical copies, so any one of them
    stands for the loan. Grouping by the loan number lets each task drop its
    local copies before the shuffle.
    """
    return acq.dropDuplicates(["loan_sequence_number"])


# Columns that the term expressions below produce (replacing raw columns of
# the same name).
FANNIE_TERM_NAMES = ("first_payment_date", "maturity_date", "vintage", "occupancy_status",
                     "loan_purpose", "prepayment_penalty_flag", "postal_code", "mip", "dti",
                     "number_of_units")
FREDDIE_TERM_NAMES = ("credit_score", "mip", "dti", "postal_code", "first_payment_date",
                      "maturity_date", "vintage")


def fannie_term_columns() -> list[F.Column]:
    """Fannie acquisition terms in the shared layout, as column expressions.

    Months become first-of-month dates; maturity is the first payment plus
    the term; vintage is the first payment's year; occupancy ``P`` becomes
    ``O`` and purpose ``R`` becomes ``N`` (other unknown codes NULL); the
    prepayment penalty flag is always ``N``; the three ZIP digits become a
    postal code ending in 00; MIP and DTI round half away from zero.
    """
    fp = month_text_to_date("first_payment_date")
    occ = F.col("occupancy_status")
    purpose = F.col("loan_purpose")
    return [
        fp.alias("first_payment_date"),
        F.add_months(fp, F.col("original_loan_term")).alias("maturity_date"),
        F.year(fp).alias("vintage"),
        F.when(occ == "P", "O").when(occ.isin("S", "I"), occ).alias("occupancy_status"),
        F.when(purpose.isin("P", "C", "U"), purpose).when(purpose == "R", "N")
        .alias("loan_purpose"),
        F.lit("N").alias("prepayment_penalty_flag"),
        F.concat(F.col("zip_code"), F.lit("00")).cast("int").alias("postal_code"),
        round_half_away("mip").alias("mip"),
        round_half_away("dti").alias("dti"),
        F.col("number_of_units").cast("int").alias("number_of_units"),
    ]


def fannie_loan_terms(acq: DataFrame) -> DataFrame:
    """Fannie acquisition terms in the shared layout, one row per loan."""
    return distinct_fannie_acquisition(acq).select("loan_sequence_number", *fannie_term_columns())


def freddie_term_columns() -> list[F.Column]:
    """Freddie origination text fields and months as typed columns.

    Score, MIP, DTI and postal code are digit text: blank becomes NULL and
    placeholder numbers such as 9999 stay; other text stops the job.
    """
    fp = yyyymm_to_date("first_payment_date")
    return [
        digits_to_int("credit_score", "credit score").alias("credit_score"),
        digits_to_int("mip", "mortgage insurance percentage").alias("mip"),
        digits_to_int("dti", "debt-to-income ratio").alias("dti"),
        digits_to_int("postal_code", "postal code").alias("postal_code"),
        fp.alias("first_payment_date"),
        yyyymm_to_date("maturity_date").alias("maturity_date"),
        F.year(fp).alias("vintage"),
    ]


def freddie_loan_terms(orig: DataFrame) -> DataFrame:
    """Freddie origination terms as typed columns, one row per loan."""
    return orig.select("loan_sequence_number", *freddie_term_columns())


# Columns of the unified loan attribute layout, in order.
LOAN_ATTRIBUTE_COLUMNS = [
    "agency_id", "loan_sequence_number", "batch", "vintage", "first_payment_date",
    "original_upb", "original_interest_rate", "original_loan_term", "credit_score",
    "oltv", "ocltv", "dti", "loan_purpose", "channel", "property_state", "msa",
    "seller_name", "first_serious_dq_date",
]


def fannie_loan_core(acq: DataFrame) -> DataFrame:
    """Fannie loans with the attributes the reports use (no history yet)."""
    fp = month_text_to_date("first_payment_date")
    purpose = F.col("loan_purpose")
    return distinct_fannie_acquisition(acq).select(
        F.lit(FANNIE).alias("agency_id"),
        "loan_sequence_number",
        batch_of().alias("batch"),
        F.year(fp).alias("vintage"),
        fp.alias("first_payment_date"),
        "original_upb", "original_interest_rate", "original_loan_term",
        "credit_score",
        F.col("original_ltv").alias("oltv"),
        F.col("original_cltv").alias("ocltv"),
        round_half_away("dti").alias("dti"),
        F.when(purpose.isin("P", "C", "U"), purpose).when(purpose == "R", "N")
        .alias("loan_purpose"),
        "channel", "property_state", "seller_name",
    )


def freddie_loan_core(orig: DataFrame) -> DataFrame:
    """Freddie loans with the attributes the reports use (no history yet)."""
    fp = yyyymm_to_date("first_payment_date")
    return orig.select(
        F.lit(FREDDIE).alias("agency_id"),
        "loan_sequence_number",
        batch_of().alias("batch"),
        F.year(fp).alias("vintage"),
        fp.alias("first_payment_date"),
        "original_upb", "original_interest_rate", "original_loan_term",
        digits_to_int("credit_score", "credit score").alias("credit_score"),
        F.col("oltv").cast("decimal(7,2)").alias("oltv"),
        "ocltv",
        digits_to_int("dti", "debt-to-income ratio").alias("dti"),
        "loan_purpose", "channel", "property_state", "msa", "seller_name",
    )
