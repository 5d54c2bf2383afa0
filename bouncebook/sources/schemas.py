"""Declared schemas of the eleven raw sources.

The sources are owned upstream; reading them with a declared schema pins the
types the report relies on (money as decimal(18,2), timestamps without time
zone) and fails fast when a column goes missing.
"""

from __future__ import annotations

SOURCE_SCHEMAS: dict[str, str] = {
    "charges_a": (
        "money_transfer_id STRING, state STRING, description STRING, amount DECIMAL(18,2), "
        "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
    "charges_b": (
        "transaction_guid STRING, driven_loan_guid STRING, effective_date DATE, "
        "effective_amount DECIMAL(18,2), is_nsf_resolved BOOLEAN, description STRING, "
        "created_at TIMESTAMP_NTZ"
    ),
    "charge_details_b": (
        "nsf_transaction_guid STRING, resolved_date TIMESTAMP_NTZ, updated_date TIMESTAMP_NTZ"
    ),
    "ledger": (
        "money_transfer_id STRING, loan_guid STRING, correlation_id STRING, correlation_guid STRING, "
        "tk_transaction_guid STRING, transaction_type STRING, request_type STRING, "
        "debit_amount DECIMAL(18,2), posted_at TIMESTAMP_NTZ"
    ),
    "loan_snapshots": (
        "driven_ubl_guid STRING, dbt_valid_from TIMESTAMP_NTZ, dbt_valid_to TIMESTAMP_NTZ, "
        "dbt_updated_at TIMESTAMP_NTZ, state STRING, overridden_dpd INT, final_delinquency INT, "
        "account_status STRING, total_nsfs INT, provision_rate DOUBLE, arrears_balance DECIMAL(18,2), "
        "outstanding_balance DECIMAL(18,2), principal_balance DECIMAL(18,2), new_cash DECIMAL(18,2), "
        "beacon_score INT, loan_deposited_at TIMESTAMP_NTZ"
    ),
    "loans": (
        "driven_ubl_guid STRING, merchant_guid STRING, loan_deposited_at TIMESTAMP_NTZ, "
        "repayment_schedule STRING, loan_term INT, principal_amount DECIMAL(18,2)"
    ),
    "loan_referential": "loan_guid STRING, risk_group_combined STRING, existing_customer INT",
    "merchants": "guid STRING, macro_industry STRING, addresses STRING",
    "adjudications": "merchant_guid STRING, created_at TIMESTAMP_NTZ, target_id INT, offer_context STRING",
    "portfolio_snapshots": "as_of_date DATE, total_outstanding_balance DECIMAL(18,2)",
    "payment_plans": (
        "guid STRING, turnkey_guid STRING, loan_guid STRING, merchant_guid STRING, plan_type STRING, "
        "start_date TIMESTAMP_NTZ, end_date TIMESTAMP_NTZ"
    ),
}

# The column that identifies a row's entity in each source, used by the
# source quality check.
SOURCE_KEYS: dict[str, str] = {
    "charges_a": "money_transfer_id",
    "charges_b": "transaction_guid",
    "charge_details_b": "nsf_transaction_guid",
    "ledger": "money_transfer_id",
    "loan_snapshots": "driven_ubl_guid",
    "loans": "driven_ubl_guid",
    "loan_referential": "loan_guid",
    "merchants": "guid",
    "adjudications": "merchant_guid",
    "portfolio_snapshots": "as_of_date",
    "payment_plans": "guid",
}
