"""Stored fact tables: loans, monthly observations and zero-balance events.

The loans table has one row per loan with its normalized terms, parties,
metro, outcomes, house price index, spread and HARP link. All enrichments
are joins on the loan number (one shuffle of the origination rows and one
partial aggregation of the monthly rows) or broadcasts of size-checked
lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.functions.columns import (
    FANNIE, FREDDIE, code_to_int, month_text_to_date, yyyymm_to_date,
)
from loanscope.operators import conform, enrich, parties
from loanscope.operators.history import (
    LOAN, fannie_first_zero_balance, fannie_history, freddie_first_zero_balance, freddie_history,
    original_servicer,
)

LOANS_COLUMNS = [
    "loan_id", "agency_id", "credit_score", "first_payment_date", "first_time_homebuyer_flag",
    "maturity_date", "msa", "mip", "number_of_units", "occupancy_status", "ocltv", "dti",
    "original_upb", "oltv", "original_interest_rate", "channel", "prepayment_penalty_flag",
    "product_type", "property_state", "property_type", "postal_code", "loan_sequence_number",
    "loan_purpose", "original_loan_term", "number_of_borrowers", "seller_id", "servicer_id",
    "super_conforming_flag", "pre_harp_loan_sequence_number", "vintage", "hpi_index_id",
    "hpi_at_origination", "final_zero_balance_code", "final_zero_balance_date",
    "first_serious_dq_date", "sato", "co_borrower_credit_score", "mortgage_insurance_type",
    "relocation_mortgage_indicator",
]

ZERO_BALANCE_COLUMNS = [
    ("loan_sequence_number", "string"), ("date", "date"), ("zero_balance_code", "int"),
    ("zero_balance_date", "date"), ("last_paid_installment_date", "date"),
    ("mi_recoveries", "decimal(14,2)"), ("net_sales_proceeds", "decimal(14,2)"),
    ("non_mi_recoveries", "decimal(14,2)"), ("expenses", "decimal(14,2)"),
    ("legal_costs", "decimal(14,2)"), ("maintenance_costs", "decimal(14,2)"),
    ("taxes_and_insurance", "decimal(14,2)"), ("miscellaneous_expenses", "decimal(14,2)"),
    ("actual_loss_calculation", "decimal(14,2)"), ("modification_cost", "decimal(14,2)"),
    ("foreclosure_date", "date"), ("disposition_date", "date"),
    ("foreclosure_costs", "decimal(14,2)"), ("preservation_and_repair_costs", "decimal(14,2)"),
    ("asset_recovery_costs", "decimal(14,2)"), ("associated_taxes", "decimal(14,2)"),
    ("net_sale_proceeds", "decimal(14,2)"), ("credit_enhancement_proceeds", "decimal(14,2)"),
    ("repurchase_make_whole_proceeds", "decimal(14,2)"),
    ("other_foreclosure_proceeds", "decimal(14,2)"), ("non_interest_bearing_upb", "decimal(14,2)"),
    ("principal_forgiveness_upb", "decimal(14,2)"),
    ("repurchase_make_whole_proceeds_flag", "string"),
    ("foreclosure_principal_write_off_amount", "decimal(14,2)"),
    ("servicing_activity_indicator", "string"),
]


def _zero_balance_layout(df: DataFrame, given: dict) -> DataFrame:
    """Project onto the shared 30-column layout; columns not given are typed NULLs."""
    cols = []
    for name, kind in ZERO_BALANCE_COLUMNS:
        c = given.get(name)
        if c is None:
            c = F.col(name) if name in df.columns and name not in given else F.lit(None)
        cols.append(c.cast(kind).alias(name))
    return df.select(*cols)


def fannie_zero_balance_table(acq: DataFrame, perf: DataFrame) -> DataFrame:
    """Every distinct coded Fannie monthly row of a known loan, loss columns kept."""
    coded = (perf.where(F.col("zero_balance_code").isNotNull()).distinct()
             .join(conform.distinct_fannie_acquisition(acq).select(LOAN), LOAN, "left_semi"))
    freddie_only = ["mi_recoveries", "net_sales_proceeds", "non_mi_recoveries", "expenses",
                    "legal_costs", "maintenance_costs", "taxes_and_insurance",
                    "actual_loss_calculation", "modification_cost"]
    given = {"date": F.col("reporting_period"),
             "zero_balance_code": code_to_int("zero_balance_code"),
             "zero_balance_date": month_text_to_date("zero_balance_date")}
    given.update({c: F.lit(None) for c in freddie_only})
    return _zero_balance_layout(coded, given)


def freddie_zero_balance_table(orig: DataFrame, perf: DataFrame) -> DataFrame:
    """Every distinct coded Freddie monthly row of a known loan (blank codes too)."""
    coded = (perf.where(F.col("zero_balance_code").isNotNull()).distinct()
             .join(orig.select(LOAN), LOAN, "left_semi"))
    proceeds = F.col("net_sales_proceeds")
    kept = ["mi_recoveries", "non_mi_recoveries", "expenses", "legal_costs", "maintenance_costs",
            "taxes_and_insurance", "miscellaneous_expenses", "actual_loss_calculation",
            "modification_cost"]
    given = {name: F.lit(None) for name, _ in ZERO_BALANCE_COLUMNS}
    given.update({c: F.col(c) for c in kept})
    given.update({
        "loan_sequence_number": F.col(LOAN),
        "date": yyyymm_to_date("reporting_period"),
        "zero_balance_code": code_to_int("zero_balance_code"),
        "zero_balance_date": yyyymm_to_date("zero_balance_effective_date"),
        "last_paid_installment_date": yyyymm_to_date("ddlpi"),
        "net_sales_proceeds": F.when(F.trim(proceeds).isin("C", "U"), F.lit(None))
        .otherwise(F.trim(proceeds).cast("decimal(14,2)")),
    })
    return _zero_balance_layout(coded, given)


def fannie_loans_table(acq: DataFrame, perf: DataFrame, mapping: DataFrame,
                       registry: DataFrame, index_tables, rates: DataFrame,
                       with_batch: bool = False) -> DataFrame:
    """The 39-column Fannie loans table.

    ``registry`` must already hold every party name (see
    ``parties.extend_registry``); ``index_tables`` provides ``catalog``,
    ``state_ids`` and ``monthly``. The super-conforming flag is not
    published by Fannie and stays NULL; the HARP link is looked up by the
    new loan number for loans of the HARP file only. ``with_batch`` adds
    the loan's batch as a 40th column, for partitioned storage.
    """
    terms = conform.fannie_term_columns()
    loans = conform.distinct_fannie_acquisition(acq)
    loans = loans.select(*[c for c in loans.columns if c not in conform.FANNIE_TERM_NAMES], *terms)
    harp = (mapping.groupBy(F.col("post_harp_loan_sequence_number").alias("_new"))
            .agg(F.min("pre_harp_loan_sequence_number").alias("_old")))
    base = (loans.join(fannie_history(perf), LOAN, "left")
            .join(original_servicer(perf), LOAN, "left")
            .join(fannie_first_zero_balance(perf), LOAN, "left")
            .join(harp, (F.col(LOAN) == F.col("_new")) & conform.is_harp_file("source_file"), "left"))
    base = base.select(F.lit(FANNIE).alias("agency_id"), "*",
                       conform.batch_of().alias("batch"))
    shaped = base.select(
        "agency_id", "credit_score", "first_payment_date",
        F.col("first_time_homebuyer_indicator").alias("first_time_homebuyer_flag"),
        "maturity_date", "msa", "mip", "number_of_units", "occupancy_status",
        F.col("original_cltv").alias("ocltv"), "dti", "original_upb",
        F.col("original_ltv").alias("oltv"), "original_interest_rate", "channel",
        "prepayment_penalty_flag", "product_type", "property_state", "property_type",
        "postal_code", LOAN, "loan_purpose", "original_loan_term", "number_of_borrowers",
        F.when(F.col("seller_name") != "", F.col("seller_name")).alias("seller_name"),
        "servicer_name",
        F.lit(None).cast("string").alias("super_conforming_flag"),
        F.col("_old").alias("pre_harp_loan_sequence_number"), "vintage",
        F.col("first_zero_balance.code").alias("final_zero_balance_code"),
        F.col("first_zero_balance.zb_date").alias("final_zero_balance_date"),
        "first_serious_dq_date", "co_borrower_credit_score", "mortgage_insurance_type",
        "relocation_mortgage_indicator", "batch")
    return _finish_loans(shaped, registry, index_tables, rates, with_batch)


def freddie_loans_table(orig: DataFrame, perf: DataFrame, registry: DataFrame,
                        index_tables, rates: DataFrame, with_batch: bool = False) -> DataFrame:
    """The 39-column Freddie loans table.

    Metro, servicer and HARP link come from the origination file; the
    co-borrower score, insurance type and relocation flag are not published
    and stay NULL.
    """
    terms = conform.freddie_term_columns()
    typed = orig.select(*[c for c in orig.columns if c not in conform.FREDDIE_TERM_NAMES], *terms)
    base = (typed.join(freddie_history(perf), LOAN, "left")
            .join(freddie_first_zero_balance(perf), LOAN, "left"))
    shaped = base.select(
        F.lit(FREDDIE).alias("agency_id"), "credit_score", "first_payment_date",
        "first_time_homebuyer_flag", "maturity_date", "msa", "mip", "number_of_units",
        "occupancy_status", "ocltv", "dti", "original_upb",
        F.col("oltv").cast("decimal(7,2)").alias("oltv"), "original_interest_rate", "channel",
        "prepayment_penalty_flag", "product_type", "property_state", "property_type",
        "postal_code", LOAN, "loan_purpose", "original_loan_term", "number_of_borrowers",
        F.when(F.col("seller_name") != "", F.col("seller_name")).alias("seller_name"),
        F.when(F.col("servicer_name") != "", F.col("servicer_name")).alias("servicer_name"),
        "super_conforming_flag", "pre_harp_loan_sequence_number", "vintage",
        F.col("first_zero_balance.code").alias("final_zero_balance_code"),
        F.col("first_zero_balance.zb_date").alias("final_zero_balance_date"),
        "first_serious_dq_date",
        F.lit(None).cast("int").alias("co_borrower_credit_score"),
        F.lit(None).cast("int").alias("mortgage_insurance_type"),
        F.lit(None).cast("string").alias("relocation_mortgage_indicator"),
        conform.batch_of().alias("batch"))
    return _finish_loans(shaped, registry, index_tables, rates, with_batch)


def _finish_loans(shaped: DataFrame, registry: DataFrame, index_tables, rates: DataFrame,
                  with_batch: bool) -> DataFrame:
    with_ids = parties.attach_party_ids(shaped, registry)
    enriched = enrich.enrich_loans(with_ids, index_tables.catalog, index_tables.state_ids,
                                   index_tables.monthly, rates)
    columns = LOANS_COLUMNS + (["batch"] if with_batch else [])
    return enriched.withColumn("loan_id", parties.loan_id_column()).select(*columns)
