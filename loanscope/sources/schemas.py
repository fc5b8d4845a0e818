"""Explicit schemas of the raw tables and of the stored tables.

Raw tables are typed as staging receives them: month text stays text,
money is decimal(14,2), rates decimal(7,4) and ratios decimal(7,2). Reading
with an explicit schema keeps scans from inferring types and lets the
Parquet reader prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType,
)

MONEY = DecimalType(14, 2)
RATE = DecimalType(7, 4)
RATIO = DecimalType(7, 2)
SUM_MONEY = DecimalType(24, 2)


def _schema(spec: str) -> StructType:
    """Build a StructType from ``name:type`` pairs separated by commas."""
    types = {
        "text": StringType(), "int": IntegerType(), "long": LongType(),
        "money": MONEY, "rate": RATE, "ratio": RATIO, "date": DateType(),
        "double": DoubleType(), "bool": BooleanType(),
    }
    fields = []
    for item in spec.split(","):
        name, kind = item.strip().split(":")
        fields.append(StructField(name, types[kind], True))
    return StructType(fields)


# Fannie acquisition file: one row per loan (25 file columns + source_file).
FANNIE_ACQUISITION = _schema(
    "loan_sequence_number:text, channel:text, seller_name:text,"
    " original_interest_rate:rate, original_upb:money, original_loan_term:int,"
    " origination_date:text, first_payment_date:text, original_ltv:ratio,"
    " original_cltv:ratio, number_of_borrowers:int, dti:ratio, credit_score:int,"
    " first_time_homebuyer_indicator:text, loan_purpose:text, property_type:text,"
    " number_of_units:text, occupancy_status:text, property_state:text,"
    " zip_code:text, mip:ratio, product_type:text, co_borrower_credit_score:int,"
    " mortgage_insurance_type:int, relocation_mortgage_indicator:text,"
    " source_file:text")

# Fannie performance file: one row per loan and month (31 columns).
FANNIE_PERFORMANCE = _schema(
    "loan_sequence_number:text, reporting_period:date, servicer_name:text,"
    " current_interest_rate:rate, current_upb:money, loan_age:int, rmm:int,"
    " adjusted_rmm:int, maturity_date:text, msa:int, dq_status:text,"
    " modification_flag:text, zero_balance_code:text, zero_balance_date:text,"
    " last_paid_installment_date:date, foreclosure_date:date,"
    " disposition_date:date, foreclosure_costs:money,"
    " preservation_and_repair_costs:money, asset_recovery_costs:money,"
    " miscellaneous_expenses:money, associated_taxes:money,"
    " net_sale_proceeds:money, credit_enhancement_proceeds:money,"
    " repurchase_make_whole_proceeds:money, other_foreclosure_proceeds:money,"
    " non_interest_bearing_upb:money, principal_forgiveness_upb:money,"
    " repurchase_make_whole_proceeds_flag:text,"
    " foreclosure_principal_write_off_amount:money,"
    " servicing_activity_indicator:text")

# Freddie origination file: one row per loan (27 file columns + source_file).
FREDDIE_ORIGINATION = _schema(
    "credit_score:text, first_payment_date:int, first_time_homebuyer_flag:text,"
    " maturity_date:int, msa:int, mip:text, number_of_units:int,"
    " occupancy_status:text, ocltv:ratio, dti:text, original_upb:money, oltv:int,"
    " original_interest_rate:rate, channel:text, prepayment_penalty_flag:text,"
    " product_type:text, property_state:text, property_type:text,"
    " postal_code:text, loan_sequence_number:text, loan_purpose:text,"
    " original_loan_term:int, number_of_borrowers:int, seller_name:text,"
    " servicer_name:text, super_conforming_flag:text,"
    " pre_harp_loan_sequence_number:text, source_file:text")

# Freddie performance file: one row per loan and month (23 columns).
FREDDIE_PERFORMANCE = _schema(
    "loan_sequence_number:text, reporting_period:text, current_upb:money,"
    " dq_status:text, loan_age:int, rmm:int, repurchase_flag:text,"
    " modification_flag:text, zero_balance_code:text,"
    " zero_balance_effective_date:int, current_interest_rate:rate,"
    " current_deferred_upb:money, ddlpi:int, mi_recoveries:money,"
    " net_sales_proceeds:text, non_mi_recoveries:money, expenses:money,"
    " legal_costs:money, maintenance_costs:money, taxes_and_insurance:money,"
    " miscellaneous_expenses:money, actual_loss_calculation:money,"
    " modification_cost:money")

HARP_MAPPING = _schema(
    "pre_harp_loan_sequence_number:text, post_harp_loan_sequence_number:text")

MARKET_RATES = _schema(
    "month:date, rate_30_year:ratio, points_30_year:ratio,"
    " zero_point_rate_30_year:ratio, rate_15_year:ratio, points_15_year:ratio,"
    " zero_point_rate_15_year:ratio")

HOUSE_PRICE_QUARTERS = _schema(
    "kind:text, area:text, area_name:text, yr:int, qtr:int, index_nsa:double")

COUNTY_CROSSWALK = _schema(
    "cbsa_code:int, msad_code:int, csa_code:int, cbsa_name:text, msa_type:text,"
    " msad_name:text, csa_name:text, county:text, state:text, state_fips:int,"
    " county_fips:int, county_type:text, state_abbreviation:text")

SERVICER_REGISTRY = _schema("id:int, name:text")

# Lines of delivered text files.
FILE_LINES = _schema("source_file:text, line_number:long, line:text")

RAW_SCHEMAS = {
    "fannie_acquisition": FANNIE_ACQUISITION,
    "fannie_performance": FANNIE_PERFORMANCE,
    "freddie_origination": FREDDIE_ORIGINATION,
    "freddie_performance": FREDDIE_PERFORMANCE,
    "harp_mapping": HARP_MAPPING,
    "market_rates": MARKET_RATES,
    "house_price_quarters": HOUSE_PRICE_QUARTERS,
    "county_crosswalk": COUNTY_CROSSWALK,
    "servicer_registry": SERVICER_REGISTRY,
    "loan_file_lines": FILE_LINES,
    "reference_file_lines": FILE_LINES,
}

# Stored tables, in the column order of the shared data model.

LOANS = _schema(
    "loan_id:long, agency_id:int, credit_score:int, first_payment_date:date,"
    " first_time_homebuyer_flag:text, maturity_date:date, msa:int, mip:int,"
    " number_of_units:int, occupancy_status:text, ocltv:ratio, dti:int,"
    " original_upb:money, oltv:ratio, original_interest_rate:rate, channel:text,"
    " prepayment_penalty_flag:text, product_type:text, property_state:text,"
    " property_type:text, postal_code:int, loan_sequence_number:text,"
    " loan_purpose:text, original_loan_term:int, number_of_borrowers:int,"
    " seller_id:int, servicer_id:int, super_conforming_flag:text,"
    " pre_harp_loan_sequence_number:text, vintage:int, hpi_index_id:int,"
    " hpi_at_origination:double, final_zero_balance_code:int,"
    " final_zero_balance_date:date, first_serious_dq_date:date, sato:double,"
    " co_borrower_credit_score:int, mortgage_insurance_type:int,"
    " relocation_mortgage_indicator:text")

MONTHLY_OBSERVATIONS = _schema(
    "loan_sequence_number:text, date:date, current_upb:money, previous_upb:money,"
    " dq_status:int, previous_dq_status:int, loan_age:int, rmm:int,"
    " repurchase_flag:text, modification_flag:text, zero_balance_code:int,"
    " zero_balance_date:date, current_interest_rate:rate")

ZERO_BALANCE_OBSERVATIONS = _schema(
    "loan_sequence_number:text, date:date, zero_balance_code:int,"
    " zero_balance_date:date, last_paid_installment_date:date,"
    " mi_recoveries:money, net_sales_proceeds:money, non_mi_recoveries:money,"
    " expenses:money, legal_costs:money, maintenance_costs:money,"
    " taxes_and_insurance:money, miscellaneous_expenses:money,"
    " actual_loss_calculation:money, modification_cost:money,"
    " foreclosure_date:date, disposition_date:date, foreclosure_costs:money,"
    " preservation_and_repair_costs:money, asset_recovery_costs:money,"
    " associated_taxes:money, net_sale_proceeds:money,"
    " credit_enhancement_proceeds:money, repurchase_make_whole_proceeds:money,"
    " other_foreclosure_proceeds:money, non_interest_bearing_upb:money,"
    " principal_forgiveness_upb:money, repurchase_make_whole_proceeds_flag:text,"
    " foreclosure_principal_write_off_amount:money,"
    " servicing_activity_indicator:text")

# Columns of the stored fact tables beside the agency and batch that partition them.
FACT_TABLES = {
    "loans": (
        "loan_id bigint, credit_score int, first_payment_date date, first_time_homebuyer_flag string, "
        "maturity_date date, msa int, mip int, number_of_units int, occupancy_status string, "
        "ocltv decimal(7,2), dti int, original_upb decimal(14,2), oltv decimal(7,2), "
        "original_interest_rate decimal(7,4), channel string, prepayment_penalty_flag string, "
        "product_type string, property_state string, property_type string, postal_code int, "
        "loan_sequence_number string, loan_purpose string, original_loan_term int, "
        "number_of_borrowers int, seller_id int, servicer_id int, super_conforming_flag string, "
        "pre_harp_loan_sequence_number string, vintage int, hpi_index_id int, "
        "hpi_at_origination double, final_zero_balance_code int, final_zero_balance_date date, "
        "first_serious_dq_date date, sato decimal(8,4), co_borrower_credit_score int, "
        "mortgage_insurance_type int, relocation_mortgage_indicator string"),
    "monthly_observations": (
        "loan_id bigint, loan_sequence_number string, date date, current_upb decimal(14,2), "
        "previous_upb decimal(14,2), dq_status int, previous_dq_status int, loan_age int, rmm int, "
        "repurchase_flag string, modification_flag string, zero_balance_code int, "
        "zero_balance_date date, current_interest_rate decimal(7,4)"),
    "zero_balance_monthly_observations": (
        "loan_id bigint, loan_sequence_number string, date date, zero_balance_code int, "
        "zero_balance_date date, last_paid_installment_date date, mi_recoveries decimal(14,2), "
        "net_sales_proceeds decimal(14,2), non_mi_recoveries decimal(14,2), expenses decimal(14,2), "
        "legal_costs decimal(14,2), maintenance_costs decimal(14,2), taxes_and_insurance decimal(14,2), "
        "miscellaneous_expenses decimal(14,2), actual_loss_calculation decimal(14,2), "
        "modification_cost decimal(14,2), foreclosure_date date, disposition_date date, "
        "foreclosure_costs decimal(14,2), preservation_and_repair_costs decimal(14,2), "
        "asset_recovery_costs decimal(14,2), associated_taxes decimal(14,2), "
        "net_sale_proceeds decimal(14,2), credit_enhancement_proceeds decimal(14,2), "
        "repurchase_make_whole_proceeds decimal(14,2), other_foreclosure_proceeds decimal(14,2), "
        "non_interest_bearing_upb decimal(14,2), principal_forgiveness_upb decimal(14,2), "
        "repurchase_make_whole_proceeds_flag string, "
        "foreclosure_principal_write_off_amount decimal(14,2), servicing_activity_indicator string"),
}
