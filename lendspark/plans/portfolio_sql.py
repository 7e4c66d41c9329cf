"""Reference SQL (DuckDB dialect) for the portfolio report jobs, over views named after the tables."""

_APPROVED = "(SELECT DISTINCT loan_id, customer_id, loan_amount, current_loan_status, application_date FROM loans WHERE loan_status = 'Approved')"

# Approved book size, defaults and default percentage.
PORTFOLIO_DEFAULT_RATE_SQL = f"""
SELECT count(*) AS loans, count(*) FILTER (WHERE current_loan_status = 'Defaulted') AS defaulted,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE current_loan_status = 'Defaulted') / count(*) END
         AS default_rate_percent
FROM {_APPROVED}
"""

_SERVICED = """(SELECT DISTINCT loan_id, institution_id, current_loan_status, loan_amount FROM loans
               WHERE current_loan_status IN ('Active', 'Closed', 'Defaulted'))"""

# Observed against declared default rate per partner school.
INSTITUTION_DEFAULT_RATES_SQL = f"""
SELECT i.institution_id, i.institution_type, count(*) AS loans,
       count(*) FILTER (WHERE l.current_loan_status = 'Defaulted') AS defaulted,
       100.0 * count(*) FILTER (WHERE l.current_loan_status = 'Defaulted') / count(*) AS observed_default_rate_percentage,
       i.default_rate_percentage AS declared,
       100.0 * count(*) FILTER (WHERE l.current_loan_status = 'Defaulted') / count(*) - i.default_rate_percentage AS gap,
       CAST(sum(l.loan_amount) AS DECIMAL(25,2)) AS disbursed
FROM {_SERVICED} l JOIN institutions i ON l.institution_id = i.institution_id
GROUP BY i.institution_id, i.institution_type, i.default_rate_percentage
"""

# Default performance per school type.
DEFAULT_RATE_BY_INSTITUTION_TYPE_SQL = f"""
WITH per_school AS (
  SELECT institution_id, count(*) AS loans, count(*) FILTER (WHERE current_loan_status = 'Defaulted') AS defaulted
  FROM {_SERVICED} GROUP BY institution_id
)
SELECT i.institution_type, count(*) AS institutions, avg(i.default_rate_percentage) AS mean_declared_rate,
       coalesce(sum(p.loans), 0) AS loans, coalesce(sum(p.defaulted), 0) AS defaulted,
       CASE WHEN coalesce(sum(p.loans), 0) > 0 THEN 100.0 * sum(p.defaulted) / sum(p.loans) END AS observed_rate
FROM institutions i LEFT JOIN per_school p ON i.institution_id = p.institution_id
GROUP BY i.institution_type
"""

# Application-quarter cohorts of the approved book.
VINTAGE_DEFAULT_RATES_SQL = f"""
SELECT CAST(year(application_date) AS INTEGER) AS cohort_year, CAST(quarter(application_date) AS INTEGER) AS cohort_quarter,
       count(*) AS loans, CAST(sum(loan_amount) AS DECIMAL(25,2)) AS disbursed,
       count(*) FILTER (WHERE current_loan_status = 'Defaulted') AS defaulted,
       count(*) FILTER (WHERE current_loan_status = 'Closed') AS closed,
       count(*) FILTER (WHERE current_loan_status = 'Active') AS active,
       count(*) FILTER (WHERE current_loan_status = 'Sanctioned') AS sanctioned,
       count(*) FILTER (WHERE current_loan_status = 'Defaulted') / count(*) AS default_rate
FROM {_APPROVED}
GROUP BY ALL
"""

# The five cities with the most customers.
TOP_CITIES_SQL = """
WITH per_city AS (SELECT current_city, count(*) AS customers
                  FROM (SELECT DISTINCT customer_id, current_city FROM customers) GROUP BY current_city)
SELECT CAST(row_number() OVER (ORDER BY customers DESC, current_city ASC NULLS LAST) AS INTEGER) AS rank,
       current_city, customers
FROM per_city ORDER BY customers DESC, current_city ASC NULLS LAST LIMIT 5
"""

# Portfolio figures per borrower city.
CITY_PORTFOLIO_SUMMARY_SQL = """
WITH c AS (SELECT DISTINCT customer_id, current_city FROM customers),
l AS (SELECT DISTINCT loan_id, customer_id, loan_status, loan_amount, current_loan_status FROM loans)
SELECT c.current_city, count(DISTINCT c.customer_id) AS customers, count(*) AS loans,
       count(*) FILTER (WHERE loan_status = 'Approved') AS approved_loans,
       CAST(sum(loan_amount) AS DECIMAL(25,2)) AS disbursed_amount,
       count(*) FILTER (WHERE current_loan_status = 'Defaulted') AS defaulted_loans,
       CASE WHEN count(*) FILTER (WHERE current_loan_status IN ('Active', 'Closed', 'Defaulted')) > 0
            THEN 100.0 * count(*) FILTER (WHERE current_loan_status = 'Defaulted')
                 / count(*) FILTER (WHERE current_loan_status IN ('Active', 'Closed', 'Defaulted')) END
         AS default_rate_percent
FROM l JOIN c ON l.customer_id = c.customer_id
GROUP BY c.current_city
"""

# Twenty largest borrowers by approved exposure.
BORROWER_CONCENTRATION_SQL = f"""
WITH b AS {_APPROVED},
per AS (SELECT customer_id, count(*) AS loans, CAST(sum(loan_amount) AS DECIMAL(25,2)) AS exposure FROM b GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY exposure DESC, customer_id) AS INTEGER) AS rank, customer_id, loans, exposure,
       CAST(exposure AS DOUBLE) / (SELECT CAST(sum(loan_amount) AS DOUBLE) FROM b) AS share_of_book
FROM per ORDER BY exposure DESC, customer_id LIMIT 20
"""

# Approved exposure by KYC status.
KYC_EXPOSURE_SQL = f"""
SELECT c.kyc_status, count(DISTINCT l.customer_id) AS customers, count(*) AS loans,
       CAST(sum(l.loan_amount) AS DECIMAL(25,2)) AS exposure
FROM {_APPROVED} l LEFT JOIN (SELECT DISTINCT customer_id, kyc_status FROM customers) c ON l.customer_id = c.customer_id
GROUP BY c.kyc_status
"""

# Applications and approvals per purpose.
LOAN_PURPOSE_MIX_SQL = """
SELECT loan_purpose, count(*) AS applications, count(*) FILTER (WHERE loan_status = 'Approved') AS approved,
       CASE WHEN count(*) FILTER (WHERE loan_status IN ('Approved', 'Rejected')) > 0
            THEN count(*) FILTER (WHERE loan_status = 'Approved')
                 / count(*) FILTER (WHERE loan_status IN ('Approved', 'Rejected')) END AS approval_rate,
       avg(CAST(requested_amount AS DOUBLE)) AS mean_requested,
       CAST(coalesce(sum(loan_amount) FILTER (WHERE loan_status = 'Approved'), 0) AS DECIMAL(25,2)) AS disbursed
FROM (SELECT DISTINCT loan_id, loan_purpose, loan_status, requested_amount, loan_amount FROM loans)
GROUP BY loan_purpose
"""

# Application history of every customer.
CUSTOMER_LOAN_HISTORY_SQL = """
WITH l AS (SELECT DISTINCT loan_id, customer_id, loan_status, loan_amount, application_date, current_loan_status FROM loans)
SELECT c.customer_id, count(l.loan_id) AS applications,
       count(l.loan_id) FILTER (WHERE l.loan_status = 'Approved') AS approved,
       CAST(coalesce(sum(l.loan_amount), 0) AS DECIMAL(25,2)) AS disbursed,
       min(l.application_date) AS first_application, max(l.application_date) AS last_application,
       coalesce(bool_or(l.current_loan_status = 'Defaulted'), false) AS ever_defaulted
FROM (SELECT DISTINCT customer_id FROM customers) c LEFT JOIN l ON c.customer_id = l.customer_id
GROUP BY c.customer_id
"""

# Loans through unknown or non-active partner schools.
INACTIVE_PARTNER_LENDING_SQL = """
WITH l AS (SELECT DISTINCT loan_id, institution_id, disbursement_date, loan_amount FROM loans
           WHERE loan_status = 'Approved' AND disbursement_date IS NOT NULL),
j AS (
  SELECT l.*, i.partnership_status,
         CASE WHEN i.institution_id IS NULL THEN 'unknown institution'
              WHEN i.partnership_status IS NULL OR i.partnership_status <> 'Active' THEN 'partnership not active'
              WHEN i.partnership_start_date > l.disbursement_date THEN 'before partnership start' END AS reason
  FROM l LEFT JOIN institutions i ON l.institution_id = i.institution_id
)
SELECT loan_id, institution_id, disbursement_date, loan_amount, partnership_status, reason FROM j WHERE reason IS NOT NULL
"""

_PAYMENTS = "(SELECT DISTINCT payment_id, loan_id, payment_date, due_date, payment_amount, payment_sequence_number, payment_method, payment_status FROM payments)"

# Collections per calendar month.
MONTHLY_COLLECTIONS_SQL = f"""
WITH m AS (
  SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month,
         CAST(coalesce(sum(payment_amount) FILTER (WHERE payment_status = 'Successful'), 0) AS DECIMAL(25,2)) AS collected,
         count(*) FILTER (WHERE payment_status = 'Successful') AS collected_count,
         count(*) FILTER (WHERE payment_status = 'Failed') AS failed_count,
         count(*) FILTER (WHERE payment_status = 'Pending') AS pending_count,
         CAST(coalesce(sum(payment_amount) FILTER (WHERE payment_status = 'Unallocated'), 0) AS DECIMAL(25,2)) AS unallocated
  FROM {_PAYMENTS} GROUP BY 1
)
SELECT *, CASE WHEN collected + unallocated <> 0 THEN CAST(unallocated AS DOUBLE) / CAST(collected + unallocated AS DOUBLE) END
  AS unallocated_share
FROM m
"""

# Payments per status, largest first.
PAYMENT_STATUS_COUNTS_SQL = f"""
SELECT payment_status, count(*) AS payments FROM {_PAYMENTS}
GROUP BY payment_status ORDER BY payments DESC, payment_status ASC NULLS LAST
"""

# Observed against expected payment-method shares.
PAYMENT_METHOD_DISTRIBUTION_SQL = f"""
WITH w(payment_method, weight) AS (VALUES ('Auto Debit', 0.40), ('UPI', 0.30), ('Net Banking', 0.20), ('Cheque', 0.08), ('Cash', 0.02)),
e AS (SELECT payment_method, CAST(weight AS DOUBLE) / (SELECT CAST(sum(weight) AS DOUBLE) FROM w) AS expected_share FROM w),
o AS (SELECT payment_method, count(*) AS payments FROM {_PAYMENTS} GROUP BY payment_method),
j AS (SELECT coalesce(o.payment_method, e.payment_method) AS payment_method, coalesce(o.payments, 0) AS payments,
             e.expected_share
      FROM o FULL OUTER JOIN e ON o.payment_method = e.payment_method)
SELECT payment_method, payments, payments / (SELECT sum(payments) FROM o) AS observed_share, expected_share,
       payments / (SELECT sum(payments) FROM o) - expected_share AS difference
FROM j
"""
