"""Reference SQL of the report's queries, for cross-checking the Spark jobs.

The statements are written for DuckDB over views named after the raw sources,
in the plain form of the report's definitions -- range joins, ``QUALIFY``
top-1 filters and row-by-day inequality joins -- so they check the Spark
rewrites (bucketed range joins, segmented windows, histogram curves)
independently.  They use the jobs' fixed parameters (history from 2023-01-01,
reporting from 2024-01-01, 14-day resolution, DPD limit 2, sales model 5,
observation day 2025-03-15) and the same tie-breakers as the jobs where the
definitions leave ties open.
"""

from __future__ import annotations

# Shared stages, in dependency order.  DuckDB inlines only the ones a query uses.
STAGES: dict[str, str] = {
    "legs": """
        SELECT money_transfer_id, coalesce(loan_guid, correlation_id) AS loan_id, correlation_guid,
               tk_transaction_guid, CAST(posted_at AS DATE) AS posted_date, debit_amount
        FROM ledger
        WHERE transaction_type = 'Reversal' AND request_type = 'normal_payments'
          AND posted_at >= TIMESTAMP '2023-01-01 00:00:00' AND debit_amount > 0""",
    "transfer_totals": """
        SELECT money_transfer_id, sum(debit_amount) AS amount, count(*) AS leg_count
        FROM legs GROUP BY money_transfer_id""",
    "platform_a": """
        SELECT l.loan_id, l.correlation_guid AS ario_transaction_id, l.tk_transaction_guid AS tk_transaction_id,
               l.posted_date, CAST(t.amount AS DECIMAL(28,2)) AS amount,
               coalesce(c.state = 'RESOLVED', false) AS platform_resolved, c.description,
               CASE WHEN coalesce(c.state = 'RESOLVED', false) THEN c.updated_at END AS resolved_date,
               'Ario' AS nsf_source
        FROM charges_a c
        JOIN legs l ON l.money_transfer_id = c.money_transfer_id
        JOIN transfer_totals t ON t.money_transfer_id = c.money_transfer_id
        WHERE c.created_at > TIMESTAMP '2023-01-01 00:00:00'
        QUALIFY row_number() OVER (
            PARTITION BY l.correlation_guid
            ORDER BY l.posted_date NULLS LAST, l.loan_id NULLS LAST, l.tk_transaction_guid NULLS LAST,
                     resolved_date NULLS LAST, c.description NULLS LAST) = 1""",
    "charges_b_first": """
        SELECT * FROM charges_b
        WHERE created_at > TIMESTAMP '2023-01-01 00:00:00'
        QUALIFY row_number() OVER (
            PARTITION BY transaction_guid
            ORDER BY effective_date NULLS LAST, created_at NULLS LAST, effective_amount NULLS LAST,
                     driven_loan_guid NULLS LAST, is_nsf_resolved NULLS LAST, description NULLS LAST) = 1""",
    "platform_b": """
        SELECT f.driven_loan_guid AS loan_id,
               (SELECT max(lt.correlation_guid) FROM ledger lt WHERE lt.tk_transaction_guid = f.transaction_guid)
                   AS ario_transaction_id,
               f.transaction_guid AS tk_transaction_id, f.effective_date AS posted_date,
               CAST(f.effective_amount AS DECIMAL(28,2)) AS amount, f.is_nsf_resolved AS platform_resolved,
               f.description,
               CASE WHEN f.is_nsf_resolved THEN
                   (SELECT max(coalesce(d.resolved_date, d.updated_date)) FROM charge_details_b d
                    WHERE d.nsf_transaction_guid = f.transaction_guid) END AS resolved_date,
               'Turnkey' AS nsf_source
        FROM charges_b_first f""",
    "nsf_events": """
        SELECT * FROM platform_a UNION ALL SELECT * FROM platform_b""",
    "flag_snapshots": """
        SELECT k.loan_id, k.posted_date, s.state AS snapshot_state,
               coalesce(s.overridden_dpd, s.final_delinquency) AS dpd
        FROM (SELECT DISTINCT loan_id, posted_date FROM nsf_events) k
        JOIN loan_snapshots s
          ON s.driven_ubl_guid = k.loan_id
         AND CAST(k.posted_date AS TIMESTAMP) >= s.dbt_valid_from
         AND CAST(k.posted_date AS TIMESTAMP) <= s.dbt_valid_to
        QUALIFY row_number() OVER (
            PARTITION BY k.loan_id, k.posted_date
            ORDER BY s.dbt_updated_at DESC NULLS FIRST, s.dbt_valid_from DESC NULLS LAST,
                     s.dbt_valid_to DESC NULLS FIRST, s.state NULLS LAST, s.final_delinquency NULLS LAST) = 1""",
    "flag_base": """
        SELECT n.*, fs.snapshot_state, fs.dpd,
               lag(n.resolved_date) OVER (
                   PARTITION BY n.loan_id
                   ORDER BY n.posted_date NULLS LAST, n.tk_transaction_id NULLS LAST,
                            n.ario_transaction_id NULLS LAST, n.resolved_date NULLS LAST) AS prev_resolved,
               min(n.posted_date) OVER (PARTITION BY n.loan_id) AS first_day,
               max(CASE WHEN n.tk_transaction_id IS NOT NULL THEN 1 ELSE 0 END)
                   OVER (PARTITION BY n.loan_id) AS loan_has_b
        FROM nsf_events n
        LEFT JOIN flag_snapshots fs ON fs.loan_id = n.loan_id AND fs.posted_date = n.posted_date""",
    "flag_reasons": """
        SELECT *,
               CASE WHEN posted_date = first_day THEN 'earliest'
                    WHEN prev_resolved IS NULL THEN 'previous_unresolved'
                    WHEN prev_resolved >= CAST(posted_date AS TIMESTAMP) THEN 'previous_resolved_later'
                    WHEN snapshot_state IN ('writtenoff', 'readyforsettlement', 'readyforwriteoff', 'settled',
                                            'suspended') THEN 'inactive_state'
                    WHEN dpd > 2 THEN 'dpd_above_2'
                    ELSE 'new_episode' END AS reason
        FROM flag_base""",
    "flagged": """
        SELECT loan_id, ario_transaction_id, tk_transaction_id, posted_date, amount, platform_resolved,
               description, resolved_date, reason IN ('earliest', 'new_episode') AS is_first_nsf, nsf_source
        FROM flag_reasons
        WHERE loan_has_b = 0 OR tk_transaction_id IS NOT NULL""",
    "superseded": """
        SELECT loan_id, ario_transaction_id, tk_transaction_id, posted_date, amount, platform_resolved,
               description, resolved_date, reason IN ('earliest', 'new_episode') AS is_first_nsf, nsf_source
        FROM flag_reasons
        WHERE loan_has_b = 1 AND tk_transaction_id IS NULL""",
    "payments": """
        SELECT coalesce(loan_guid, correlation_id) AS loan_id, CAST(posted_at AS DATE) AS posted_date,
               CAST(sum(debit_amount) AS DECIMAL(28,2)) AS amount,
               max(correlation_guid) AS ario_transaction_id, max(tk_transaction_guid) AS tk_transaction_id
        FROM ledger
        WHERE transaction_type IN ('Principal Paid', 'Interest Paid') AND request_type = 'normal_payments'
          AND posted_at >= TIMESTAMP '2024-01-01 00:00:00' AND debit_amount > 0
        GROUP BY 1, 2""",
    "all_tx": """
        SELECT *, 'NSF' AS pymt_type FROM flagged WHERE posted_date >= DATE '2024-01-01'
        UNION ALL
        SELECT loan_id, ario_transaction_id, tk_transaction_id, posted_date, amount,
               CAST(NULL AS BOOLEAN), CAST(NULL AS VARCHAR), CAST(NULL AS TIMESTAMP), CAST(NULL AS BOOLEAN),
               CAST(NULL AS VARCHAR), 'Payment'
        FROM payments""",
    "tx": """
        SELECT loan_id, coalesce(tk_transaction_id, ario_transaction_id) AS transaction_id,
               ario_transaction_id, tk_transaction_id, amount, posted_date,
               CAST(week(posted_date) AS INTEGER) AS posted_week,
               CAST(month(posted_date) AS INTEGER) AS posted_month,
               CAST(isoyear(posted_date) AS VARCHAR) AS posted_year,
               pymt_type, is_first_nsf AS first_nsf, platform_resolved, resolved_date,
               CAST(date_diff('day', posted_date, CAST(resolved_date AS DATE)) AS INTEGER) AS time_to_cure,
               platform_resolved
                   AND CAST(date_diff('day', posted_date, CAST(resolved_date AS DATE)) AS INTEGER) <= 14
                   AS resolved,
               pymt_type = 'NSF' AS is_nsf, nsf_source
        FROM all_tx""",
    "tx_keys": """
        SELECT DISTINCT loan_id, posted_date FROM tx""",
    "snapshot_attrs": """
        SELECT k.loan_id, k.posted_date,
               coalesce(s.overridden_dpd, s.final_delinquency) AS dpd, s.account_status, s.total_nsfs,
               s.provision_rate, s.arrears_balance, s.outstanding_balance,
               s.principal_balance AS outstanding_principal,
               1 - CAST(s.principal_balance AS DOUBLE) / nullif(CAST(s.new_cash AS DOUBLE), 0) AS percentage_paid,
               s.beacon_score AS fico,
               CASE WHEN s.beacon_score < 600 THEN 'below 600' WHEN s.beacon_score < 650 THEN '600-649'
                    WHEN s.beacon_score < 700 THEN '650-699' WHEN s.beacon_score < 750 THEN '700-749'
                    WHEN s.beacon_score >= 750 THEN '750 or above' END AS fico_bucket,
               CASE WHEN s.outstanding_balance < 10000 THEN 'below $10k'
                    WHEN s.outstanding_balance < 20000 THEN '$10K-$20k'
                    WHEN s.outstanding_balance < 50000 THEN '$20K-$50k'
                    WHEN s.outstanding_balance >= 50000 THEN '$50k or above' END AS balance_bucket,
               CAST(date_diff('day', CAST(s.loan_deposited_at AS DATE), k.posted_date) AS INTEGER) AS loan_age_days,
               CASE WHEN date_diff('day', CAST(s.loan_deposited_at AS DATE), k.posted_date) < 90
                        THEN 'less than 3 months'
                    WHEN date_diff('day', CAST(s.loan_deposited_at AS DATE), k.posted_date) < 180 THEN '3-6 months'
                    WHEN date_diff('day', CAST(s.loan_deposited_at AS DATE), k.posted_date) < 365 THEN '6-12 months'
                    WHEN date_diff('day', CAST(s.loan_deposited_at AS DATE), k.posted_date) >= 365
                        THEN '12 months or above' END AS age_bucket
        FROM tx_keys k
        JOIN loan_snapshots s
          ON s.driven_ubl_guid = k.loan_id
         AND CAST(k.posted_date AS TIMESTAMP) >= s.dbt_valid_from
         AND (CAST(k.posted_date AS TIMESTAMP) <= s.dbt_valid_to OR s.dbt_valid_to IS NULL)
        QUALIFY row_number() OVER (
            PARTITION BY k.loan_id, k.posted_date
            ORDER BY s.dbt_updated_at DESC NULLS FIRST, s.dbt_valid_from DESC NULLS LAST,
                     s.dbt_valid_to DESC NULLS FIRST, s.state NULLS LAST, s.final_delinquency NULLS LAST) = 1""",
    "sales": """
        SELECT merchant_guid, created_at AS adjudication_date,
               max(CAST(round(TRY_CAST(json_extract_string(
                   CASE WHEN json_valid(offer_context) THEN offer_context END,
                   '$."merchant.average_monthly_sales"') AS DECIMAL(38,6))) AS BIGINT)) AS avg_monthly_sales
        FROM adjudications WHERE target_id = 5 GROUP BY 1, 2""",
    "loans_u": """
        SELECT * FROM loans WHERE driven_ubl_guid IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY driven_ubl_guid
            ORDER BY loan_deposited_at NULLS LAST, merchant_guid NULLS LAST, principal_amount NULLS LAST,
                     loan_term NULLS LAST, repayment_schedule NULLS LAST) = 1""",
    "loan_sales": """
        SELECT l.driven_ubl_guid, l.merchant_guid, s.adjudication_date, s.avg_monthly_sales
        FROM loans l
        JOIN sales s ON s.merchant_guid = l.merchant_guid AND s.adjudication_date <= l.loan_deposited_at
        QUALIFY row_number() OVER (PARTITION BY l.driven_ubl_guid, l.merchant_guid, l.loan_deposited_at
                                   ORDER BY s.adjudication_date DESC) = 1""",
    "referential_u": """
        SELECT * FROM loan_referential
        QUALIFY row_number() OVER (
            PARTITION BY loan_guid
            ORDER BY (existing_customer = 1) DESC NULLS LAST, risk_group_combined NULLS LAST,
                     existing_customer NULLS LAST) = 1""",
    "merchants_u": """
        SELECT guid, macro_industry AS industry,
               json_extract_string(CASE WHEN json_valid(addresses) THEN addresses END,
                                   '$.legal_business_address[0].province') AS province
        FROM merchants
        QUALIFY row_number() OVER (PARTITION BY guid ORDER BY macro_industry NULLS LAST,
                                                              addresses NULLS LAST) = 1""",
    "loan_attrs": """
        SELECT coalesce(l.driven_ubl_guid, r.loan_guid) AS loan_id, l.merchant_guid, l.loan_deposited_at,
               l.repayment_schedule, CAST(l.loan_term AS INTEGER) AS loan_term_length,
               l.principal_amount AS loan_amount, CAST(r.risk_group_combined AS VARCHAR) AS risk_group_combined,
               ls.avg_monthly_sales, m.industry, m.province,
               CASE l.repayment_schedule WHEN 'daily' THEN 365 / 12 WHEN 'weekly' THEN 52 / 12
                    WHEN 'bi-weekly' THEN 26 / 12 END AS term_quotient,
               CASE l.repayment_schedule WHEN 'daily' THEN l.loan_term * 12.0 / 365
                    WHEN 'weekly' THEN l.loan_term * 12.0 / 52
                    WHEN 'bi-weekly' THEN l.loan_term * 12.0 / 26 END AS term_months,
               CASE WHEN r.existing_customer = 1 THEN 'Existing' ELSE 'New' END AS client_type
        FROM loans_u l
        LEFT JOIN loan_sales ls ON ls.driven_ubl_guid = l.driven_ubl_guid
        LEFT JOIN merchants_u m ON m.guid = l.merchant_guid
        FULL JOIN referential_u r ON r.loan_guid = l.driven_ubl_guid""",
    "loan_attrs_banded": """
        SELECT loan_id, merchant_guid, loan_deposited_at, repayment_schedule, loan_term_length, loan_amount,
               risk_group_combined, avg_monthly_sales, industry, province,
               CAST(term_quotient AS DOUBLE) AS term_quotient, CAST(term_months AS DOUBLE) AS term_months,
               CASE WHEN term_months < 9 THEN 'less than 9 months' WHEN term_months < 12 THEN '9-12 months'
                    WHEN term_months < 18 THEN '12-18 months' WHEN term_months >= 18 THEN '18 months or above'
                    END AS term_bucket,
               client_type,
               CASE WHEN avg_monthly_sales < 50000 THEN 'below $50k'
                    WHEN avg_monthly_sales < 100000 THEN '$50K-$100k'
                    WHEN avg_monthly_sales < 200000 THEN '$100k-$200k'
                    WHEN avg_monthly_sales < 1000000 THEN '$200k-$1M'
                    WHEN avg_monthly_sales >= 1000000 THEN '$1M or above' END AS sales_bucket,
               CASE WHEN loan_amount < 25000 THEN 'below $25k' WHEN loan_amount < 50000 THEN '$25K-$50k'
                    WHEN loan_amount < 100000 THEN '$50K-$100k' WHEN loan_amount >= 100000 THEN '$100k or above'
                    END AS origination_amount_bucket
        FROM loan_attrs""",
    "portfolio_days": """
        SELECT d.posted_date, p.as_of_date, p.total_outstanding_balance AS portfolio_outstanding
        FROM (SELECT DISTINCT posted_date FROM tx) d
        JOIN portfolio_snapshots p ON d.posted_date <= p.as_of_date AND p.as_of_date < d.posted_date + 7
        QUALIFY row_number() OVER (PARTITION BY d.posted_date ORDER BY p.as_of_date DESC) = 1""",
    "report": """
        SELECT t.*,
               la.merchant_guid, la.loan_deposited_at, la.repayment_schedule, la.loan_term_length, la.loan_amount,
               la.risk_group_combined, la.avg_monthly_sales, la.industry, la.province, la.term_quotient,
               la.term_months, la.term_bucket, coalesce(la.client_type, 'New') AS client_type, la.sales_bucket, la.origination_amount_bucket,
               sa.dpd, sa.account_status, sa.total_nsfs, sa.provision_rate, sa.arrears_balance,
               sa.outstanding_balance, sa.outstanding_principal, sa.percentage_paid, sa.fico, sa.fico_bucket,
               sa.balance_bucket, sa.loan_age_days, sa.age_bucket,
               pd.portfolio_outstanding
        FROM tx t
        LEFT JOIN loan_attrs_banded la ON la.loan_id = t.loan_id
        LEFT JOIN snapshot_attrs sa ON sa.loan_id = t.loan_id AND sa.posted_date = t.posted_date
        LEFT JOIN portfolio_days pd ON pd.posted_date = t.posted_date""",
    "first_nsfs": """
        SELECT loan_id, transaction_id, posted_year, posted_week, posted_date, amount, resolved, resolved_date
        FROM tx WHERE first_nsf""",
    "plans_n": """
        SELECT loan_guid, coalesce(guid, turnkey_guid) AS pp_guid, plan_type,
               CAST(start_date AS DATE) AS plan_start, CAST(end_date AS DATE) AS plan_end
        FROM payment_plans WHERE coalesce(guid, turnkey_guid) IS NOT NULL""",
    "pairs": """
        SELECT r.*, p.pp_guid, p.plan_start, p.plan_end, p.plan_type,
               CAST(date_diff('day', r.posted_date, p.plan_start) AS INTEGER) AS time_to_payment_plan
        FROM first_nsfs r
        JOIN plans_n p
          ON r.loan_id = p.loan_guid
         AND p.plan_start >= r.posted_date
         AND date_diff('day', r.posted_date, p.plan_start) <= 55
         AND ((p.plan_type = 'deferred'
               AND (r.resolved_date IS NULL OR CAST(p.plan_start AS TIMESTAMP) < r.resolved_date))
              OR (p.plan_type IN ('skip_payment', 'reduction', 'up_to_50', '51_to_80', 'restructured_plan',
                                  'frequency_plan')
                  AND r.resolved_date IS NOT NULL AND CAST(p.plan_start AS TIMESTAMP) > r.resolved_date)
              OR p.plan_type IN ('nominal', 'covid_recovered'))""",
    "matches": """
        SELECT loan_id, transaction_id, posted_year, posted_week, posted_date, amount, resolved, resolved_date,
               pp_guid, plan_start, plan_end, plan_type, time_to_payment_plan,
               CASE WHEN plan_type = 'deferred' THEN 'Deferred'
                    WHEN plan_type IN ('skip_payment', 'reduction', 'up_to_50', '51_to_80')
                        THEN 'Reduction and skip'
                    WHEN plan_type IN ('restructured_plan', 'frequency_plan') THEN 'Restructured'
                    WHEN plan_type IN ('nominal', 'covid_recovered') THEN 'Other' END AS plan_category
        FROM (
            SELECT * FROM pairs WHERE transaction_id IS NOT NULL
            QUALIFY row_number() OVER (
                PARTITION BY pp_guid
                ORDER BY posted_date DESC NULLS LAST, transaction_id NULLS LAST, loan_id NULLS LAST,
                         amount NULLS LAST, resolved_date NULLS LAST, plan_start NULLS LAST,
                         plan_type NULLS LAST, plan_end NULLS LAST) = 1)
        QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY plan_start NULLS LAST,
                                                                        pp_guid NULLS LAST) = 1""",
    "nsf_plans": """
        SELECT *, true AS has_pp FROM matches
        UNION ALL
        SELECT f.*, CAST(NULL AS VARCHAR), CAST(NULL AS DATE), CAST(NULL AS DATE), CAST(NULL AS VARCHAR),
               CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), false
        FROM first_nsfs f
        WHERE NOT EXISTS (SELECT 1 FROM matches m WHERE m.transaction_id = f.transaction_id)""",
    "days_1_30": """
        SELECT CAST(range AS INTEGER) AS days_since_nsf FROM range(1, 31)""",
    "days_0_54": """
        SELECT CAST(range AS INTEGER) AS days_since_nsf FROM range(0, 55)""",
}


def _with(final_select: str) -> str:
    ctes = ",\n".join(f"{name} AS ({body}\n)" for name, body in STAGES.items())
    return f"WITH {ctes}\n{final_select}"


def _restated_weeks(earlier: bool = False) -> str:
    """Weekly figures of the report now, or as it stood at the start of 2025-02-15."""
    weeks = _with("""
        SELECT posted_year, posted_week, coalesce(sum(amount) FILTER (pymt_type = 'Payment'), 0) AS payment_amount,
               coalesce(sum(amount) FILTER (is_nsf), 0) AS nsf_amount,
               coalesce(sum(amount) FILTER (first_nsf), 0) AS first_nsf_amount, count(*) FILTER (resolved) AS cured_count
        FROM tx GROUP BY posted_year, posted_week""")
    if not earlier:
        return weeks
    moment = "TIMESTAMP '2025-02-15 00:00:00'"
    known = ", ".join(
        f"{table} AS (SELECT * FROM main.{table} WHERE {column} < {moment})"
        for table, column in {"ledger": "posted_at", "charges_a": "created_at", "charges_b": "created_at"}.items()
    )
    still_open = f"""SELECT * REPLACE (CASE WHEN resolved_date >= {moment} THEN false ELSE platform_resolved END AS platform_resolved,
                                  CASE WHEN resolved_date < {moment} THEN resolved_date END AS resolved_date) FROM"""
    union = STAGES["nsf_events"]
    return weeks.replace("WITH ", f"WITH {known}, ", 1).replace(union, f"{still_open} ({union})", 1)


def _weekly_amount(selector: str) -> str:
    return _with(f"""
        SELECT posted_year, posted_week,
               CAST(coalesce(sum(CASE WHEN pymt_type = 'Payment' THEN amount END), 0) AS DECIMAL(38,2)) AS payment_amount,
               CAST(coalesce(sum(CASE WHEN {selector} THEN amount END), 0) AS DECIMAL(38,2)) AS nsf_amount,
               CAST(coalesce(sum(CASE WHEN pymt_type = 'Payment' THEN amount END), 0)
                    + coalesce(sum(CASE WHEN {selector} THEN amount END), 0) AS DECIMAL(38,2)) AS total_amount,
               CAST(coalesce(sum(CASE WHEN {selector} THEN amount END), 0) AS DOUBLE)
                   / nullif(CAST(coalesce(sum(CASE WHEN pymt_type = 'Payment' THEN amount END), 0)
                                 + coalesce(sum(CASE WHEN {selector} THEN amount END), 0) AS DOUBLE), 0)
                   AS nsf_amount_rate,
               min(posted_date) AS week_start
        FROM tx GROUP BY posted_year, posted_week""")


def _weekly_count(selector: str) -> str:
    return _with(f"""
        SELECT posted_year, posted_week,
               CAST(count(CASE WHEN pymt_type = 'Payment' THEN 1 END) AS BIGINT) AS payment_count,
               CAST(count(CASE WHEN {selector} THEN 1 END) AS BIGINT) AS nsf_count,
               CAST(count(CASE WHEN pymt_type = 'Payment' THEN 1 END) + count(CASE WHEN {selector} THEN 1 END)
                    AS BIGINT) AS total_count,
               CAST(count(CASE WHEN {selector} THEN 1 END) AS DOUBLE)
                   / nullif(count(CASE WHEN pymt_type = 'Payment' THEN 1 END)
                            + count(CASE WHEN {selector} THEN 1 END), 0) AS nsf_frequency_rate,
               min(posted_date) AS week_start
        FROM tx GROUP BY posted_year, posted_week""")


def _exposure(selector: str) -> str:
    return _with(f"""
        SELECT posted_week, posted_year, loan_id, min(outstanding_balance) AS nsf_amount,
               max(portfolio_outstanding) AS week_portfolio_outstanding,
               CAST(min(outstanding_balance) AS DOUBLE)
                   / nullif(CAST(max(portfolio_outstanding) AS DOUBLE), 0) AS nsf_percentage
        FROM report WHERE {selector} GROUP BY posted_year, posted_week, loan_id""")


def _cure_curve(selector: str) -> str:
    # Row-by-day inequality join, as the curve is defined.
    return _with(f"""
        , cohort AS (
            SELECT * FROM tx
            WHERE {selector} AND posted_date < DATE '2025-03-15' - 30 AND posted_month BETWEEN 1 AND 12),
        denoms AS (SELECT posted_year, sum(amount) AS year_amount, count(*) AS year_count
                   FROM cohort GROUP BY posted_year)
        SELECT d.days_since_nsf, r.posted_year,
               CAST(sum(CASE WHEN r.resolved THEN r.amount ELSE 0 END) AS DOUBLE)
                   / nullif(CAST(min(den.year_amount) AS DOUBLE), 0) AS amount_cure_rate,
               CAST(count(CASE WHEN r.resolved THEN 1 END) AS DOUBLE)
                   / nullif(min(den.year_count), 0) AS count_cure_rate
        FROM days_1_30 d
        LEFT JOIN cohort r ON r.time_to_cure <= d.days_since_nsf
        LEFT JOIN denoms den ON den.posted_year = r.posted_year
        GROUP BY d.days_since_nsf, r.posted_year""")


def _plan_curve(selector: str) -> str:
    return _with(f"""
        , denoms AS (
            SELECT posted_year, sum(amount) AS year_amount, count(transaction_id) AS year_count
            FROM tx WHERE first_nsf AND {selector} AND posted_month BETWEEN 1 AND 12 GROUP BY posted_year),
        numer AS (SELECT * FROM nsf_plans WHERE {selector} AND month(posted_date) BETWEEN 1 AND 12)
        SELECT d.days_since_nsf, pp.posted_year, pp.plan_category,
               CAST(sum(CASE WHEN pp.plan_start IS NOT NULL THEN pp.amount ELSE 0 END) AS DOUBLE)
                   / nullif(CAST(min(den.year_amount) AS DOUBLE), 0) AS amount_pp_rate,
               CAST(count(CASE WHEN pp.plan_start IS NOT NULL THEN 1 END) AS DOUBLE)
                   / nullif(min(den.year_count), 0) AS count_pp_rate
        FROM days_0_54 d
        LEFT JOIN numer pp ON pp.time_to_payment_plan <= d.days_since_nsf
        LEFT JOIN denoms den ON den.posted_year = pp.posted_year
        GROUP BY d.days_since_nsf, pp.posted_year, pp.plan_category""")


def _rate_by(keys: str) -> str:
    return _with(f"""
        SELECT {keys},
               CAST(coalesce(sum(CASE WHEN pymt_type = 'Payment' THEN amount END), 0) AS DECIMAL(38,2)) AS payment_amount,
               CAST(coalesce(sum(CASE WHEN is_nsf THEN amount END), 0) AS DECIMAL(38,2)) AS nsf_amount,
               CAST(count(CASE WHEN is_nsf THEN 1 END) AS BIGINT) AS nsf_count,
               CAST(coalesce(sum(CASE WHEN is_nsf THEN amount END), 0) AS DOUBLE)
                   / nullif(CAST(coalesce(sum(CASE WHEN pymt_type = 'Payment' THEN amount END), 0)
                                 + coalesce(sum(CASE WHEN is_nsf THEN amount END), 0) AS DOUBLE), 0)
                   AS nsf_amount_rate
        FROM report GROUP BY {keys}""")


REFERENCE_SQL: dict[str, str] = {
    "transfer_reversal_totals": _with(
        "SELECT money_transfer_id, CAST(amount AS DECIMAL(28,2)) AS amount, leg_count FROM transfer_totals"),
    "platform_a_nsfs": _with("SELECT * FROM platform_a"),
    "platform_b_nsfs": _with("SELECT * FROM platform_b"),
    "nsf_events": _with("SELECT * FROM nsf_events"),
    "flagged_nsfs": _with("SELECT * FROM flagged"),
    "superseded_platform_a_nsfs": _with("SELECT * FROM superseded"),
    "episode_flag_reasons": _with(
        "SELECT loan_id, ario_transaction_id, tk_transaction_id, posted_date, nsf_source, reason, "
        "reason IN ('earliest', 'new_episode') AS is_first_nsf FROM flag_reasons"),
    "daily_loan_payments": _with(
        "SELECT loan_id, posted_date, amount, ario_transaction_id, tk_transaction_id FROM payments"),
    "all_transactions": _with("SELECT * FROM all_tx"),
    "nsf_report_transactions": _with("SELECT * FROM tx"),
    "loan_snapshot_attributes": _with(
        "SELECT t.loan_id, t.transaction_id, t.posted_date, t.pymt_type, sa.* EXCLUDE (loan_id, posted_date) "
        "FROM tx t LEFT JOIN snapshot_attrs sa ON sa.loan_id = t.loan_id AND sa.posted_date = t.posted_date"),
    "merchant_loan_attributes": _with(
        "SELECT t.loan_id, t.transaction_id, t.posted_date, "
        "la.* EXCLUDE (loan_id) REPLACE (coalesce(la.client_type, 'New') AS client_type) "
        "FROM tx t LEFT JOIN loan_attrs_banded la ON la.loan_id = t.loan_id"),
    "portfolio_attributes": _with(
        "SELECT t.loan_id, t.transaction_id, t.posted_date, pd.portfolio_outstanding "
        "FROM tx t LEFT JOIN portfolio_days pd ON pd.posted_date = t.posted_date"),
    "nsf_report_refresh": _with("SELECT * FROM report"),
    "publish_report_view": _with("SELECT * FROM report"),
    "merchant_monthly_sales": _with("SELECT * FROM sales"),
    "sales_at_origination": _with("""
        SELECT l.driven_ubl_guid, l.merchant_guid, ls.adjudication_date, ls.avg_monthly_sales,
               CASE WHEN ls.avg_monthly_sales < 50000 THEN 'below $50k'
                    WHEN ls.avg_monthly_sales < 100000 THEN '$50K-$100k'
                    WHEN ls.avg_monthly_sales < 200000 THEN '$100k-$200k'
                    WHEN ls.avg_monthly_sales < 1000000 THEN '$200k-$1M'
                    WHEN ls.avg_monthly_sales >= 1000000 THEN '$1M or above' END AS sales_bucket
        FROM loans l LEFT JOIN loan_sales ls
          ON ls.driven_ubl_guid = l.driven_ubl_guid AND ls.merchant_guid IS NOT DISTINCT FROM l.merchant_guid"""),
    "merchant_province": _with("""
        SELECT guid, macro_industry AS industry,
               json_extract_string(CASE WHEN json_valid(addresses) THEN addresses END,
                                   '$.legal_business_address[0].province') AS province
        FROM merchants"""),
    "loan_term_profile": _with("""
        SELECT l.driven_ubl_guid, l.repayment_schedule, l.loan_term,
               CASE l.repayment_schedule WHEN 'daily' THEN 365 / 12 WHEN 'weekly' THEN 52 / 12
                    WHEN 'bi-weekly' THEN 26 / 12 END AS term_quotient,
               CASE l.repayment_schedule WHEN 'daily' THEN l.loan_term * 12.0 / 365
                    WHEN 'weekly' THEN l.loan_term * 12.0 / 52
                    WHEN 'bi-weekly' THEN l.loan_term * 12.0 / 26 END AS term_months,
               CASE WHEN term_months < 9 THEN 'less than 9 months' WHEN term_months < 12 THEN '9-12 months'
                    WHEN term_months < 18 THEN '12-18 months' WHEN term_months >= 18 THEN '18 months or above'
                    END AS term_bucket,
               CASE WHEN l.principal_amount < 25000 THEN 'below $25k'
                    WHEN l.principal_amount < 50000 THEN '$25K-$50k'
                    WHEN l.principal_amount < 100000 THEN '$50K-$100k'
                    WHEN l.principal_amount >= 100000 THEN '$100k or above' END AS origination_amount_bucket,
               CASE WHEN EXISTS (SELECT 1 FROM loan_referential r
                                 WHERE r.loan_guid = l.driven_ubl_guid AND r.existing_customer = 1)
                    THEN 'Existing' ELSE 'New' END AS client_type
        FROM loans l"""),
    "loan_snapshot_as_of": _with("""
        SELECT driven_ubl_guid, state, coalesce(overridden_dpd, final_delinquency) AS dpd, outstanding_balance,
               principal_balance AS outstanding_principal,
               1 - CAST(principal_balance AS DOUBLE) / nullif(CAST(new_cash AS DOUBLE), 0) AS percentage_paid,
               CASE WHEN beacon_score < 600 THEN 'below 600' WHEN beacon_score < 650 THEN '600-649'
                    WHEN beacon_score < 700 THEN '650-699' WHEN beacon_score < 750 THEN '700-749'
                    WHEN beacon_score >= 750 THEN '750 or above' END AS fico_bucket
        FROM loan_snapshots
        WHERE dbt_valid_from <= TIMESTAMP '2025-03-15 00:00:00'
          AND (TIMESTAMP '2025-03-15 00:00:00' <= dbt_valid_to OR dbt_valid_to IS NULL)
        QUALIFY row_number() OVER (
            PARTITION BY driven_ubl_guid
            ORDER BY dbt_updated_at DESC NULLS FIRST, dbt_valid_from DESC NULLS LAST,
                     dbt_valid_to DESC NULLS FIRST, state NULLS LAST, final_delinquency NULLS LAST) = 1"""),
    "portfolio_balance_by_date": _with("""
        SELECT d.posted_date, p.as_of_date, p.total_outstanding_balance AS portfolio_outstanding
        FROM (SELECT CAST(range AS DATE) AS posted_date
              FROM range(DATE '2024-01-01', DATE '2025-03-15', INTERVAL 1 DAY)) d
        LEFT JOIN portfolio_snapshots p ON d.posted_date <= p.as_of_date AND p.as_of_date < d.posted_date + 7
        QUALIFY row_number() OVER (PARTITION BY d.posted_date ORDER BY p.as_of_date DESC NULLS LAST) = 1"""),
    "unmatched_charges_a": _with("""
        SELECT money_transfer_id, state, amount, created_at FROM charges_a c
        WHERE created_at > TIMESTAMP '2023-01-01 00:00:00'
          AND NOT EXISTS (SELECT 1 FROM legs l WHERE l.money_transfer_id = c.money_transfer_id)"""),
    "unmatched_charges_b": _with("""
        SELECT transaction_guid, count(*) AS row_count, min(effective_date) AS earliest_effective_date
        FROM charges_b c
        WHERE created_at > TIMESTAMP '2023-01-01 00:00:00' AND transaction_guid IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM ledger l WHERE l.tk_transaction_guid = c.transaction_guid)
        GROUP BY transaction_guid"""),
    "weekly_nsf_amount_rate": _weekly_amount("is_nsf"),
    "weekly_first_nsf_amount_rate": _weekly_amount("first_nsf"),
    "weekly_nsf_frequency_rate": _weekly_count("is_nsf"),
    "weekly_first_nsf_frequency_rate": _weekly_count("first_nsf"),
    "weekly_loan_exposure": _exposure("is_nsf"),
    "weekly_first_nsf_loan_exposure": _exposure("first_nsf"),
    "cure_curve_all_nsfs": _cure_curve("is_nsf"),
    "cure_curve_first_nsfs": _cure_curve("first_nsf"),
    "cure_cohort_totals": _with("""
        SELECT posted_year, CAST(sum(amount) AS DECIMAL(38,2)) AS year_total_amount,
               CAST(count(*) AS BIGINT) AS year_total_count,
               CAST(coalesce(sum(CASE WHEN resolved THEN amount END), 0) AS DECIMAL(38,2)) AS resolved_amount,
               CAST(count(CASE WHEN resolved THEN 1 END) AS BIGINT) AS resolved_count
        FROM tx WHERE is_nsf AND posted_date < DATE '2025-03-15' - 30 GROUP BY posted_year"""),
    "candidate_plan_pairs": _with(
        "SELECT transaction_id, loan_id, posted_date, pp_guid, plan_type, time_to_payment_plan FROM pairs"),
    "plan_matches": _with("SELECT * FROM matches"),
    "nsf_payment_plans": _with("SELECT * FROM nsf_plans"),
    "plan_uptake_curve": _plan_curve("true"),
    "plan_uptake_curve_resolved": _plan_curve("resolved"),
    "plan_category_mix": _with("""
        SELECT posted_year, plan_category, CAST(count(*) AS BIGINT) AS plan_count,
               CAST(sum(amount) AS DECIMAL(38,2)) AS nsf_amount, min(time_to_payment_plan) AS min_days,
               max(time_to_payment_plan) AS max_days
        FROM nsf_plans WHERE has_pp GROUP BY posted_year, plan_category"""),
    "plan_outcome_cures": _with("""
        SELECT posted_year, plan_category, CAST(count(*) AS BIGINT) AS plan_count,
               CAST(count(*) FILTER (WHERE observed) AS BIGINT) AS observed_count,
               CAST(count(*) FILTER (WHERE observed AND NOT again) AS BIGINT) AS cured_count,
               count(*) FILTER (WHERE observed AND NOT again) / nullif(count(*) FILTER (WHERE observed), 0) AS cured_share
        FROM (SELECT m.*, m.plan_start < DATE '2025-01-14' AS observed,
                     EXISTS (SELECT 1 FROM tx t WHERE t.is_nsf AND t.loan_id = m.loan_id
                             AND t.posted_date BETWEEN m.plan_start + 1 AND m.plan_start + 60) AS again
              FROM nsf_plans m WHERE has_pp)
        GROUP BY posted_year, plan_category"""),
    "unattributed_plans": _with("""
        SELECT p.pp_guid, p.loan_guid, p.plan_type,
               EXISTS (SELECT 1 FROM pairs c WHERE c.pp_guid = p.pp_guid) AS had_candidate
        FROM plans_n p
        WHERE NOT EXISTS (SELECT 1 FROM matches m WHERE m.pp_guid = p.pp_guid)
        QUALIFY row_number() OVER (PARTITION BY p.pp_guid ORDER BY p.plan_type NULLS LAST,
                                                                    p.loan_guid NULLS LAST) = 1"""),
    "payment_streaks": _with("""
        SELECT loan_id, min(posted_date) AS start_date, max(posted_date) AS end_date,
               CASE WHEN bounced THEN 'bounced' ELSE 'paid' END AS outcome, CAST(count(*) AS BIGINT) AS day_count,
               CAST(sum(amount) AS DECIMAL(38,2)) AS amount, max(posted_date) = max(last_day) AS is_current
        FROM (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY posted_date)
                        - row_number() OVER (PARTITION BY loan_id, bounced ORDER BY posted_date) AS island,
                     max(posted_date) OVER (PARTITION BY loan_id) AS last_day
              FROM (SELECT loan_id, posted_date, bool_or(is_nsf) AS bounced,
                           coalesce(CASE WHEN bool_or(is_nsf) THEN sum(amount) FILTER (WHERE is_nsf) ELSE sum(amount) END, 0) AS amount
                    FROM tx WHERE loan_id IS NOT NULL GROUP BY loan_id, posted_date))
        GROUP BY loan_id, bounced, island"""),
    "loan_nsf_episode_summary": _with("""
        SELECT loan_id, CAST(count(*) AS BIGINT) AS nsf_count,
               CAST(count(CASE WHEN first_nsf THEN 1 END) AS BIGINT) AS episode_count,
               CAST(sum(amount) AS DECIMAL(38,2)) AS nsf_amount,
               CAST(count(CASE WHEN resolved THEN 1 END) AS BIGINT) AS cured_count,
               min(posted_date) AS first_nsf_date, max(posted_date) AS last_nsf_date
        FROM tx WHERE is_nsf GROUP BY loan_id"""),
    "merchant_nsf_exposure": _with("""
        SELECT merchant_guid,
               CAST(coalesce(sum(CASE WHEN pymt_type = 'Payment' THEN amount END), 0) AS DECIMAL(38,2)) AS payment_amount,
               CAST(coalesce(sum(CASE WHEN is_nsf THEN amount END), 0) AS DECIMAL(38,2)) AS nsf_amount,
               CAST(count(DISTINCT CASE WHEN is_nsf THEN loan_id END) AS BIGINT) AS loans_with_nsf,
               CAST(coalesce(sum(CASE WHEN is_nsf THEN amount END), 0) AS DOUBLE)
                   / nullif(CAST(coalesce(sum(CASE WHEN pymt_type = 'Payment' THEN amount END), 0)
                                 + coalesce(sum(CASE WHEN is_nsf THEN amount END), 0) AS DOUBLE), 0) AS nsf_share
        FROM report GROUP BY merchant_guid"""),
    "open_nsf_aging": _with("""
        SELECT CASE WHEN date_diff('day', posted_date, DATE '2025-03-15') < 15 THEN '0-14'
                    WHEN date_diff('day', posted_date, DATE '2025-03-15') < 31 THEN '15-30'
                    WHEN date_diff('day', posted_date, DATE '2025-03-15') < 61 THEN '31-60'
                    WHEN date_diff('day', posted_date, DATE '2025-03-15') < 91 THEN '61-90'
                    ELSE 'over 90' END AS age_band,
               CAST(count(*) AS BIGINT) AS open_count, CAST(sum(amount) AS DECIMAL(38,2)) AS open_amount
        FROM tx WHERE is_nsf AND platform_resolved IS NOT TRUE GROUP BY 1"""),
    "monthly_nsf_rate_by_industry": _rate_by("posted_year, posted_month, industry"),
    "monthly_nsf_rate_by_province": _rate_by("posted_year, posted_month, province"),
    "nsf_rate_by_fico_bucket": _rate_by("posted_year, fico_bucket"),
    "nsf_rate_by_sales_bucket": _rate_by("posted_year, sales_bucket"),
    "nsf_rate_by_term_bucket": _rate_by("posted_year, term_bucket"),
    "nsf_rate_by_repayment_schedule": _rate_by("posted_year, repayment_schedule"),
    "loan_episode_durations": _with("""
        , starts AS (SELECT DISTINCT loan_id, posted_date AS episode_start FROM flagged WHERE is_first_nsf),
        spans AS (
            SELECT s.*, lead(episode_start) OVER (PARTITION BY loan_id ORDER BY episode_start) AS next_episode_start
            FROM starts s)
        SELECT sp.loan_id, sp.episode_start, sp.next_episode_start,
               CAST(date_diff('day', sp.episode_start, sp.next_episode_start) AS INTEGER) AS episode_days,
               CAST(count(*) AS BIGINT) AS nsf_count, CAST(sum(f.amount) AS DECIMAL(38,2)) AS nsf_amount,
               CAST(count(CASE WHEN f.platform_resolved THEN 1 END) AS BIGINT) AS cured_count
        FROM spans sp
        JOIN flagged f
          ON f.loan_id IS NOT DISTINCT FROM sp.loan_id
         AND f.posted_date >= sp.episode_start
         AND (sp.next_episode_start IS NULL OR f.posted_date < sp.next_episode_start)
        GROUP BY sp.loan_id, sp.episode_start, sp.next_episode_start"""),
    "nsf_rate_by_age_bucket": _rate_by("posted_year, age_bucket"),
    "nsf_rate_by_balance_bucket": _rate_by("posted_year, balance_bucket"),
    "first_nsf_rate_by_client_type": _with("""
        SELECT posted_year, posted_month, client_type,
               CAST(count(CASE WHEN pymt_type = 'Payment' THEN 1 END) AS BIGINT) AS payment_count,
               CAST(count(CASE WHEN first_nsf THEN 1 END) AS BIGINT) AS first_nsf_count,
               CAST(count(CASE WHEN first_nsf THEN 1 END) AS DOUBLE)
                   / nullif(count(CASE WHEN pymt_type = 'Payment' THEN 1 END)
                            + count(CASE WHEN first_nsf THEN 1 END), 0) AS first_nsf_frequency_rate
        FROM report GROUP BY posted_year, posted_month, client_type"""),
    "cure_rate_by_platform_monthly": _with("""
        SELECT posted_year, posted_month, nsf_source, CAST(count(*) AS BIGINT) AS nsf_count,
               CAST(count(CASE WHEN resolved THEN 1 END) AS BIGINT) AS cured_count,
               CAST(count(CASE WHEN resolved IS NULL THEN 1 END) AS BIGINT) AS unknown_count,
               CAST(count(CASE WHEN resolved THEN 1 END) AS DOUBLE) / count(*) AS cure_rate
        FROM tx WHERE is_nsf GROUP BY posted_year, posted_month, nsf_source"""),
    "time_to_cure_histogram": _with("""
        SELECT posted_year, time_to_cure, CAST(count(*) AS BIGINT) AS nsf_count,
               CAST(sum(amount) AS DECIMAL(38,2)) AS nsf_amount
        FROM tx WHERE is_nsf AND time_to_cure IS NOT NULL GROUP BY posted_year, time_to_cure"""),
    "weekly_nsf_amount_by_source": _with("""
        SELECT posted_year, posted_week, nsf_source, CAST(sum(amount) AS DECIMAL(38,2)) AS nsf_amount,
               CAST(count(*) AS BIGINT) AS nsf_count, CAST(count(DISTINCT loan_id) AS BIGINT) AS loans
        FROM tx WHERE is_nsf GROUP BY posted_year, posted_week, nsf_source"""),
    "weekly_portfolio_nsf_share": _with("""
        SELECT posted_year, posted_week, CAST(sum(amount) AS DECIMAL(38,2)) AS nsf_amount,
               max(portfolio_outstanding) AS portfolio_outstanding,
               CAST(sum(amount) AS DOUBLE) / nullif(CAST(max(portfolio_outstanding) AS DOUBLE), 0) AS nsf_share
        FROM report WHERE is_nsf GROUP BY posted_year, posted_week"""),
    "source_key_quality": """
        SELECT * FROM (
        SELECT 'charges_a' AS table_name, 'money_transfer_id' AS key_column, count(*) AS row_count,
               count(*) - count(money_transfer_id) AS null_key_rows, count(DISTINCT money_transfer_id) AS distinct_keys,
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM charges_a)) AS duplicate_rows FROM charges_a
        UNION ALL SELECT 'charges_b', 'transaction_guid', count(*), count(*) - count(transaction_guid),
               count(DISTINCT transaction_guid), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM charges_b))
               FROM charges_b
        UNION ALL SELECT 'charge_details_b', 'nsf_transaction_guid', count(*), count(*) - count(nsf_transaction_guid),
               count(DISTINCT nsf_transaction_guid),
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM charge_details_b)) FROM charge_details_b
        UNION ALL SELECT 'ledger', 'money_transfer_id', count(*), count(*) - count(money_transfer_id),
               count(DISTINCT money_transfer_id), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ledger))
               FROM ledger
        UNION ALL SELECT 'loan_snapshots', 'driven_ubl_guid', count(*), count(*) - count(driven_ubl_guid),
               count(DISTINCT driven_ubl_guid),
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_snapshots)) FROM loan_snapshots
        UNION ALL SELECT 'loans', 'driven_ubl_guid', count(*), count(*) - count(driven_ubl_guid),
               count(DISTINCT driven_ubl_guid), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loans))
               FROM loans
        UNION ALL SELECT 'loan_referential', 'loan_guid', count(*), count(*) - count(loan_guid),
               count(DISTINCT loan_guid),
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_referential)) FROM loan_referential
        UNION ALL SELECT 'merchants', 'guid', count(*), count(*) - count(guid), count(DISTINCT guid),
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM merchants)) FROM merchants
        UNION ALL SELECT 'adjudications', 'merchant_guid', count(*), count(*) - count(merchant_guid),
               count(DISTINCT merchant_guid),
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM adjudications)) FROM adjudications
        UNION ALL SELECT 'portfolio_snapshots', 'as_of_date', count(*), count(*) - count(as_of_date),
               count(DISTINCT as_of_date),
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM portfolio_snapshots)) FROM portfolio_snapshots
        UNION ALL SELECT 'payment_plans', 'guid', count(*), count(*) - count(guid), count(DISTINCT guid),
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payment_plans)) FROM payment_plans)""",
    "snapshot_interval_overlaps": """
        SELECT x.driven_ubl_guid,
               x.dbt_valid_from AS first_valid_from, x.dbt_valid_to AS first_valid_to,
               x.dbt_updated_at AS first_updated_at,
               y.dbt_valid_from AS second_valid_from, y.dbt_valid_to AS second_valid_to,
               y.dbt_updated_at AS second_updated_at
        FROM (SELECT *, row_number() OVER () AS n FROM loan_snapshots) x
        JOIN (SELECT *, row_number() OVER () AS n FROM loan_snapshots) y ON x.driven_ubl_guid = y.driven_ubl_guid
        WHERE (x.dbt_valid_from, coalesce(x.dbt_updated_at, TIMESTAMP '9999-01-01'), coalesce(x.dbt_valid_to, TIMESTAMP '9999-01-01'), x.n)
              < (y.dbt_valid_from, coalesce(y.dbt_updated_at, TIMESTAMP '9999-01-01'), coalesce(y.dbt_valid_to, TIMESTAMP '9999-01-01'), y.n)
          AND (x.dbt_valid_to IS NULL OR y.dbt_valid_from < x.dbt_valid_to)""",
}

# Streaming jobs end, once every row has arrived, where the batch definitions do.
REFERENCE_SQL.update({
    "nsf_report_incremental_refresh": REFERENCE_SQL["nsf_report_refresh"],
    "streaming_platform_a_nsfs": REFERENCE_SQL["platform_a_nsfs"],
    "streaming_platform_b_nsfs": REFERENCE_SQL["platform_b_nsfs"],
    "streaming_daily_loan_payments": REFERENCE_SQL["daily_loan_payments"],
    "streaming_weekly_ledger_totals": """
        SELECT CAST(isoyear(CAST(posted_at AS DATE)) AS VARCHAR) AS posted_year,
               CAST(week(CAST(posted_at AS DATE)) AS INTEGER) AS posted_week,
               CAST(coalesce(sum(CASE WHEN transaction_type IN ('Principal Paid', 'Interest Paid')
                                      THEN debit_amount END), 0) AS DECIMAL(38,2)) AS payment_amount,
               CAST(coalesce(sum(CASE WHEN transaction_type = 'Reversal' THEN debit_amount END), 0)
                    AS DECIMAL(38,2)) AS reversal_amount,
               CAST(coalesce(sum(CASE WHEN transaction_type = 'Reversal' THEN debit_amount END), 0) AS DOUBLE)
                   / nullif(CAST(coalesce(sum(CASE WHEN transaction_type IN ('Principal Paid', 'Interest Paid')
                                                   THEN debit_amount END), 0) AS DOUBLE), 0) AS reversal_share
        FROM ledger
        WHERE request_type = 'normal_payments' AND debit_amount > 0
          AND posted_at >= TIMESTAMP '2024-01-01 00:00:00'
        GROUP BY 1, 2""",
    "open_nsf_worklist": _with("""
        SELECT r.loan_id, any_value(l.merchant_guid) AS merchant_guid, count(*) AS open_count,
               CAST(sum(r.amount) AS DECIMAL(38,2)) AS open_amount, min(r.posted_date) AS oldest_open_date,
               DATE '2025-03-15' - min(r.posted_date) AS days_open, any_value(s.state) AS state, any_value(s.dpd) AS dpd,
               any_value(s.outstanding_balance) AS outstanding_balance,
               EXISTS (SELECT 1 FROM payment_plans p
                       WHERE p.loan_guid = r.loan_id AND CAST(p.start_date AS DATE) <= DATE '2025-03-15'
                         AND (p.end_date IS NULL OR CAST(p.end_date AS DATE) >= DATE '2025-03-15')) AS has_running_plan
        FROM tx r LEFT JOIN loans l ON l.driven_ubl_guid = r.loan_id
        LEFT JOIN (SELECT driven_ubl_guid, state, coalesce(overridden_dpd, final_delinquency) AS dpd, outstanding_balance
                   FROM loan_snapshots
                   WHERE dbt_valid_from <= TIMESTAMP '2025-03-15' AND (dbt_valid_to IS NULL OR dbt_valid_to >= TIMESTAMP '2025-03-15')
                   QUALIFY row_number() OVER (
                       PARTITION BY driven_ubl_guid
                       ORDER BY dbt_updated_at DESC NULLS FIRST, dbt_valid_from DESC NULLS LAST, dbt_valid_to DESC NULLS FIRST,
                                state NULLS LAST, final_delinquency NULLS LAST) = 1) s ON s.driven_ubl_guid = r.loan_id
        WHERE r.is_nsf AND NOT coalesce(r.platform_resolved, false)
        GROUP BY r.loan_id"""),
    "reversal_reconciliation": _with("""
        SELECT CAST(date_trunc('month', g.posted_at) AS DATE) AS month,
               CASE WHEN g.tk_transaction_guid IN (SELECT tk_transaction_id FROM tx WHERE is_nsf AND tk_transaction_id IS NOT NULL)
                      OR g.correlation_guid IN (SELECT ario_transaction_id FROM tx WHERE is_nsf AND ario_transaction_id IS NOT NULL)
                    THEN 'reported'
                    WHEN g.correlation_guid IN (SELECT ario_transaction_id FROM superseded WHERE ario_transaction_id IS NOT NULL)
                    THEN 'superseded'
                    WHEN NOT EXISTS (SELECT 1 FROM charges_a a WHERE a.money_transfer_id = g.money_transfer_id
                                     AND a.created_at > TIMESTAMP '2023-01-01')
                     AND NOT EXISTS (SELECT 1 FROM charges_b b WHERE b.transaction_guid = g.tk_transaction_guid
                                     AND b.created_at > TIMESTAMP '2023-01-01')
                    THEN 'no_charge' ELSE 'unexplained' END AS outcome,
               count(*) AS leg_count, CAST(sum(g.debit_amount) AS DECIMAL(38,2)) AS leg_amount
        FROM ledger g
        WHERE g.transaction_type = 'Reversal' AND g.request_type = 'normal_payments' AND g.debit_amount > 0
          AND g.posted_at >= TIMESTAMP '2024-01-01'
        GROUP BY 1, 2"""),
    "writeoff_curve_first_nsfs": _with("""
        , cohort AS (
            SELECT t.posted_year, t.amount,
                   (SELECT min(greatest(0, CAST(s.dbt_valid_from AS DATE) - t.posted_date)) FROM loan_snapshots s
                    WHERE s.driven_ubl_guid = t.loan_id AND s.state = 'writtenoff'
                      AND (s.dbt_valid_to IS NULL OR s.dbt_valid_to > CAST(t.posted_date AS TIMESTAMP))) AS days
            FROM tx t WHERE t.first_nsf AND t.posted_date < DATE '2025-03-15' - 180)
        SELECT CAST(d.day AS INT) AS days_since_nsf, posted_year,
               CAST(coalesce(sum(CASE WHEN days <= d.day THEN amount END), 0) AS DOUBLE) / nullif(CAST(sum(amount) AS DOUBLE), 0) AS amount_writeoff_rate,
               CAST(count(CASE WHEN days <= d.day THEN 1 END) AS DOUBLE) / count(*) AS count_writeoff_rate
        FROM cohort CROSS JOIN range(0, 181) d(day) GROUP BY 1, 2"""),
    "censored_cure_curve": _with("""
        , seen AS (
            SELECT posted_year, coalesce(amount, 0) AS amount,
                   coalesce(platform_resolved AND posted_date + time_to_cure <= DATE '2025-03-15', false) AS cured,
                   CASE WHEN coalesce(platform_resolved AND posted_date + time_to_cure <= DATE '2025-03-15', false)
                        THEN greatest(time_to_cure, 0) ELSE DATE '2025-03-15' - posted_date END AS until
            FROM tx WHERE is_nsf AND posted_date <= DATE '2025-03-15'),
        risk AS (
            SELECT posted_year, CAST(d.day AS INT) AS day, count(*) AS n, sum(amount) AS dollars,
                   count(CASE WHEN cured AND until = d.day THEN 1 END) AS gone,
                   coalesce(sum(CASE WHEN cured AND until = d.day THEN amount END), 0) AS gone_dollars
            FROM seen JOIN range(0, 91) d(day) ON until >= d.day GROUP BY 1, 2)
        SELECT posted_year, day AS days_since_nsf, n AS at_risk_count, gone AS cured_count,
               1 - product(1 - gone / n) OVER w AS count_cure_share,
               1 - product(CASE WHEN dollars = 0 THEN 1 ELSE 1 - CAST(gone_dollars AS DOUBLE) / CAST(dollars AS DOUBLE) END) OVER w AS amount_cure_share
        FROM risk WINDOW w AS (PARTITION BY posted_year ORDER BY day)"""),
    "repaired_loan_history": """
        WITH versions AS (
            SELECT *, row_number() OVER () AS n FROM (SELECT DISTINCT * FROM loan_snapshots)
            WHERE dbt_valid_to IS NULL OR dbt_valid_from < dbt_valid_to),
        instants AS (
            SELECT driven_ubl_guid AS loan, dbt_valid_from AS moment FROM versions
            UNION SELECT driven_ubl_guid, dbt_valid_to FROM versions WHERE dbt_valid_to IS NOT NULL),
        steps AS (SELECT loan, moment, lead(moment) OVER (PARTITION BY loan ORDER BY moment) AS upto FROM instants),
        in_force AS (
            SELECT s.moment, s.upto, v.* FROM steps s
            JOIN versions v ON v.driven_ubl_guid = s.loan AND v.dbt_valid_from <= s.moment AND (v.dbt_valid_to IS NULL OR v.dbt_valid_to > s.moment)
            QUALIFY row_number() OVER (PARTITION BY s.loan, s.moment ORDER BY v.dbt_updated_at DESC NULLS FIRST, v.dbt_valid_from DESC, v.n) = 1),
        runs AS (
            SELECT *, CASE WHEN lag(n) OVER w = n AND lag(upto) OVER w = moment THEN 0 ELSE 1 END AS fresh
            FROM in_force WINDOW w AS (PARTITION BY driven_ubl_guid ORDER BY moment)),
        spans AS (SELECT *, sum(fresh) OVER (PARTITION BY driven_ubl_guid ORDER BY moment) AS span FROM runs)
        SELECT driven_ubl_guid, min(moment) AS dbt_valid_from, CASE WHEN bool_or(upto IS NULL) THEN NULL ELSE max(upto) END AS dbt_valid_to,
               any_value(dbt_updated_at) AS dbt_updated_at, any_value(state) AS state, any_value(overridden_dpd) AS overridden_dpd,
               any_value(final_delinquency) AS final_delinquency, any_value(account_status) AS account_status,
               any_value(total_nsfs) AS total_nsfs, any_value(provision_rate) AS provision_rate,
               any_value(arrears_balance) AS arrears_balance, any_value(outstanding_balance) AS outstanding_balance,
               any_value(principal_balance) AS principal_balance, any_value(new_cash) AS new_cash,
               any_value(beacon_score) AS beacon_score, any_value(loan_deposited_at) AS loan_deposited_at
        FROM spans GROUP BY driven_ubl_guid, span""",
    "streaming_flagged_nsfs": REFERENCE_SQL["flagged_nsfs"],
    "delinquency_roll_rates": """
        WITH days AS (
            SELECT CAST(range AS DATE) AS month_start FROM range(DATE '2024-01-01', DATE '2025-03-02', INTERVAL 1 MONTH)),
        in_force AS (
            SELECT d.month_start, s.* FROM days d
            JOIN loan_snapshots s ON s.dbt_valid_from <= CAST(d.month_start AS TIMESTAMP)
             AND (s.dbt_valid_to IS NULL OR CAST(d.month_start AS TIMESTAMP) <= s.dbt_valid_to)
            QUALIFY row_number() OVER (
                PARTITION BY d.month_start, s.driven_ubl_guid
                ORDER BY s.dbt_updated_at DESC NULLS FIRST, s.dbt_valid_from DESC NULLS LAST,
                         s.dbt_valid_to DESC NULLS FIRST, s.state NULLS LAST, s.final_delinquency NULLS LAST) = 1),
        banded AS (
            SELECT month_start, driven_ubl_guid, outstanding_balance, coalesce(overridden_dpd, final_delinquency) AS dpd,
                   CASE WHEN state IN ('writtenoff', 'readyforsettlement', 'readyforwriteoff', 'settled', 'suspended') THEN state
                        WHEN dpd <= 2 THEN 'current' WHEN dpd <= 30 THEN '3-30' WHEN dpd <= 60 THEN '31-60'
                        WHEN dpd <= 90 THEN '61-90' WHEN dpd > 90 THEN 'over 90' ELSE 'unknown' END AS band
            FROM in_force)
        SELECT a.month_start, a.band AS from_band, coalesce(b.band, 'gone') AS to_band, count(*) AS loan_count,
               CAST(coalesce(sum(a.outstanding_balance), 0) AS DECIMAL(38,2)) AS balance,
               count(*) / sum(count(*)) OVER (PARTITION BY a.month_start, a.band) AS loan_share
        FROM banded a
        LEFT JOIN banded b ON b.driven_ubl_guid = a.driven_ubl_guid AND b.month_start = a.month_start + INTERVAL 1 MONTH
        WHERE a.month_start <= DATE '2025-02-01'
        GROUP BY 1, 2, 3""",
    "report_restatements": f"""
        WITH now_weeks AS ({_restated_weeks()}), then_weeks AS ({_restated_weeks(earlier=True)})
        SELECT posted_year, posted_week, t.payment_amount AS payment_amount_then,
               coalesce(n.payment_amount, 0) AS payment_amount_now, t.nsf_amount AS nsf_amount_then,
               coalesce(n.nsf_amount, 0) AS nsf_amount_now, t.first_nsf_amount AS first_nsf_amount_then,
               coalesce(n.first_nsf_amount, 0) AS first_nsf_amount_now, t.cured_count AS cured_count_then,
               coalesce(n.cured_count, 0) AS cured_count_now
        FROM then_weeks t LEFT JOIN now_weeks n USING (posted_year, posted_week)""",
})
