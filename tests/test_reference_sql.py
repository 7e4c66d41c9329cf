"""Every job with reference SQL returns the same rows as DuckDB running that SQL on the same files."""

import re

import pytest

from lendspark.plans import portfolio, portfolio_sql, quality, quality_sql
from lendspark.plans import servicing, servicing_sql, underwriting, underwriting_sql
from oracle import assert_same_rows, data_dir, duck_connection

CASES = [
    (portfolio.portfolio_default_rate, portfolio_sql.PORTFOLIO_DEFAULT_RATE_SQL),
    (portfolio.institution_default_rates, portfolio_sql.INSTITUTION_DEFAULT_RATES_SQL),
    (portfolio.default_rate_by_institution_type, portfolio_sql.DEFAULT_RATE_BY_INSTITUTION_TYPE_SQL),
    (portfolio.vintage_default_rates, portfolio_sql.VINTAGE_DEFAULT_RATES_SQL),
    (portfolio.top_cities, portfolio_sql.TOP_CITIES_SQL),
    (portfolio.city_portfolio_summary, portfolio_sql.CITY_PORTFOLIO_SUMMARY_SQL),
    (portfolio.borrower_concentration, portfolio_sql.BORROWER_CONCENTRATION_SQL),
    (portfolio.kyc_exposure, portfolio_sql.KYC_EXPOSURE_SQL),
    (portfolio.loan_purpose_mix, portfolio_sql.LOAN_PURPOSE_MIX_SQL),
    (portfolio.customer_loan_history, portfolio_sql.CUSTOMER_LOAN_HISTORY_SQL),
    (portfolio.inactive_partner_lending, portfolio_sql.INACTIVE_PARTNER_LENDING_SQL),
    (portfolio.monthly_collections, portfolio_sql.MONTHLY_COLLECTIONS_SQL),
    (portfolio.payment_status_counts, portfolio_sql.PAYMENT_STATUS_COUNTS_SQL),
    (portfolio.payment_method_distribution, portfolio_sql.PAYMENT_METHOD_DISTRIBUTION_SQL),
    (quality.loan_quality_profile, quality_sql.LOAN_QUALITY_PROFILE_SQL),
    (quality.business_rule_audit, quality_sql.BUSINESS_RULE_AUDIT_SQL),
    (quality.referential_integrity, quality_sql.REFERENTIAL_INTEGRITY_SQL),
    (quality.table_row_counts, quality_sql.TABLE_ROW_COUNTS_SQL),
    (quality.duplicate_rows_report, quality_sql.DUPLICATE_ROWS_REPORT_SQL),
    (quality.lookup_key_check, quality_sql.LOOKUP_KEY_CHECK_SQL),
    (quality.customer_quality_profile, quality_sql.CUSTOMER_QUALITY_PROFILE_SQL),
    (quality.table_preview, quality_sql.TABLE_PREVIEW_SQL),
    (quality.loans_by_status, quality_sql.LOANS_BY_STATUS_SQL),
    (quality.serviceable_loans, quality_sql.SERVICEABLE_LOANS_SQL),
    (quality.disbursement_lag_exceptions, quality_sql.DISBURSEMENT_LAG_EXCEPTIONS_SQL),
    (underwriting.approval_decisions, underwriting_sql.APPROVAL_DECISIONS_SQL),
    (underwriting.underwrite_applications, underwriting_sql.UNDERWRITE_APPLICATIONS_SQL),
    (underwriting.approval_rate_by_score_band, underwriting_sql.APPROVAL_RATE_BY_SCORE_BAND_SQL),
    (underwriting.sanctioned_amounts, underwriting_sql.SANCTIONED_AMOUNTS_SQL),
    (underwriting.emi_recalculation, underwriting_sql.EMI_RECALCULATION_SQL),
    (underwriting.loan_lifecycle, underwriting_sql.LOAN_LIFECYCLE_SQL),
    (underwriting.risk_category_performance, underwriting_sql.RISK_CATEGORY_PERFORMANCE_SQL),
    (servicing.installment_schedule, servicing_sql.INSTALLMENT_SCHEDULE_SQL),
    (servicing.amortization_ledger, servicing_sql.AMORTIZATION_LEDGER_SQL),
    (servicing.loan_balances, servicing_sql.LOAN_BALANCES_SQL),
    (servicing.late_penalties, servicing_sql.LATE_PENALTIES_SQL),
    (servicing.payment_outcomes, servicing_sql.PAYMENT_OUTCOMES_SQL),
    (servicing.payment_behavior_by_profile, servicing_sql.PAYMENT_BEHAVIOR_BY_PROFILE_SQL),
    (servicing.seasonal_lateness, servicing_sql.SEASONAL_LATENESS_SQL),
    (servicing.missed_installments, servicing_sql.MISSED_INSTALLMENTS_SQL),
    (servicing.payment_summary, servicing_sql.PAYMENT_SUMMARY_SQL),
    (servicing.duplicate_payments_report, servicing_sql.DUPLICATE_PAYMENTS_REPORT_SQL),
    (servicing.payment_references, servicing_sql.PAYMENT_REFERENCES_SQL),
    (servicing.collections_register, servicing_sql.COLLECTIONS_REGISTER_SQL),
    (servicing.default_reasons, servicing_sql.DEFAULT_REASONS_SQL),
    (servicing.dpd_bucket_summary, servicing_sql.DPD_BUCKET_SUMMARY_SQL),
    (servicing.collection_stage_summary, servicing_sql.COLLECTION_STAGE_SUMMARY_SQL),
    (servicing.never_paid_defaults, servicing_sql.NEVER_PAID_DEFAULTS_SQL),
]

MONEY = re.compile(r"amount|principal|interest_paid|emi|exposure|recovery|value|paid$")


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, scale, job, sql):
    root = data_dir(scale)
    con = duck_connection(root)
    df = job(spark, root)
    columns = con.sql(sql).columns
    assert df.columns == columns
    assert_same_rows(df, con, sql, columns, cents=MONEY)
