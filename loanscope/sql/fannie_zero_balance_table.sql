-- fannie_zero_balance_table: reference result in DuckDB SQL over the raw tables.
SELECT loan_sequence_number,
       reporting_period AS date,
       CAST(nullif(trim(zero_balance_code), '') AS INTEGER) AS zero_balance_code,
       make_date(CAST(split_part(zero_balance_date, '/', 2) AS INTEGER), CAST(split_part(zero_balance_date, '/', 1) AS INTEGER), 1) AS zero_balance_date,
       last_paid_installment_date,
       CAST(NULL AS DECIMAL(14, 2)) AS mi_recoveries,
       CAST(NULL AS DECIMAL(14, 2)) AS net_sales_proceeds,
       CAST(NULL AS DECIMAL(14, 2)) AS non_mi_recoveries,
       CAST(NULL AS DECIMAL(14, 2)) AS expenses,
       CAST(NULL AS DECIMAL(14, 2)) AS legal_costs,
       CAST(NULL AS DECIMAL(14, 2)) AS maintenance_costs,
       CAST(NULL AS DECIMAL(14, 2)) AS taxes_and_insurance,
       miscellaneous_expenses,
       CAST(NULL AS DECIMAL(14, 2)) AS actual_loss_calculation,
       CAST(NULL AS DECIMAL(14, 2)) AS modification_cost,
       foreclosure_date,
       disposition_date,
       foreclosure_costs,
       preservation_and_repair_costs,
       asset_recovery_costs,
       associated_taxes,
       net_sale_proceeds,
       credit_enhancement_proceeds,
       repurchase_make_whole_proceeds,
       other_foreclosure_proceeds,
       non_interest_bearing_upb,
       principal_forgiveness_upb,
       repurchase_make_whole_proceeds_flag,
       foreclosure_principal_write_off_amount,
       servicing_activity_indicator
FROM (SELECT DISTINCT * FROM fannie_performance WHERE zero_balance_code IS NOT NULL) p
WHERE loan_sequence_number IN (SELECT loan_sequence_number FROM fannie_acquisition)
