"""Schemas of the warehouse tables (DDL strings)."""

from __future__ import annotations

RAW_SALES = (
    "id bigint, line_id bigint, service_date date, order_code string, service_name string, "
    "category string, quantity int, unit_price decimal(10,2), total_amount decimal(10,2), "
    "balance decimal(10,2), professional_name string, client_name string, client_cpf string, "
    "client_email string, client_phone string, payment_method string, source_report string, "
    "extracted_at timestamp_ntz, unique_hash string, service_month date"
)

DIM_PROFESSIONALS = (
    "professional_id int, professional_name string, contract_model string, "
    "monthly_fixed_cost decimal(10,2), fixed_commission_rate decimal(5,2), hire_date date, "
    "is_active boolean"
)

DIM_SERVICES = (
    "service_id int, service_name string, base_category string, base_price decimal(10,2), "
    "avg_cost decimal(10,2), duration_seconds bigint, default_commission_percentage decimal(5,2), "
    "is_active boolean"
)

DIM_COMMISSION_EXCEPTIONS = (
    "professional_id int, service_id int, professional_name string, service_name string, "
    "commission_percentage decimal(5,2), created_at timestamp_ntz"
)

FACT_EXPENSES = (
    "expense_id bigint, payment_date date, reference_month date, description string, "
    "category string, expense_type string, payment_method string, installments int, "
    "current_installment int, amount decimal(10,2)"
)

FACT_SALES = (
    "source_id string, service_date date, weekday_number int, order_code string, "
    "professional_id int, professional_name string, service_id int, service_name string, "
    "category string, gross_revenue decimal(10,2), commission_percent decimal(5,2), "
    "commission_value decimal(10,2), service_avg_cost decimal(10,2), "
    "service_duration_seconds bigint, contribution_margin decimal(10,2), payment_method string, "
    "client_name string, client_phone string, commission_level string, "
    "created_at timestamp_ntz, unique_hash string, service_month date"
)

# Rows that came from files also have their file, their number in it and their text.
QUARANTINE = (
    "table_name string, row_id bigint, rule string, run_id string, source_file string, row_no bigint, fields string"
)

LEDGER = (
    "sheet_row bigint, service_date string, professional_name string, service_name string, "
    "client_name string, client_phone string, quantity string, category string, "
    "total_amount double, payment_method string, origin string, external_id string"
)
