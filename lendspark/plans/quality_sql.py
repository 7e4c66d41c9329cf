"""Reference SQL (DuckDB dialect) for the data-quality jobs, over views named after the tables."""

# Profile of the loan table as delivered.
LOAN_QUALITY_PROFILE_SQL = """
SELECT 'Data Quality Check' AS validation_type, count(*) AS total_records,
       count(*) FILTER (WHERE loan_amount IS NULL) AS null_loan_amounts,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_ids,
       count(DISTINCT customer_id) AS unique_customers,
       min(disbursement_date) AS earliest_date, max(disbursement_date) AS latest_date
FROM loans
"""

# Lending-rule audit over loans with a known borrower.
BUSINESS_RULE_AUDIT_SQL = """
SELECT 'Business Rules Validation' AS check_type,
       sum(CASE WHEN l.loan_amount > 3 * c.annual_income THEN 1 ELSE 0 END) AS high_risk_loans,
       avg(CASE WHEN l.current_loan_status = 'Defaulted' THEN 100.0 ELSE 0.0 END) AS actual_default_rate,
       count(*) FILTER (WHERE l.emi_amount > l.loan_amount) AS invalid_emi_calculations
FROM (SELECT DISTINCT loan_id, customer_id, loan_amount, emi_amount, current_loan_status FROM loans) l
JOIN (SELECT DISTINCT customer_id, annual_income FROM customers) c ON l.customer_id = c.customer_id
"""

_ORPHANS = """
SELECT '{name}' AS relationship, count(*) AS child_rows,
       count(*) FILTER (WHERE ch.{ref} IS NOT NULL AND p.k IS NULL) AS orphan_rows,
       count(*) FILTER (WHERE ch.{ref} IS NULL) AS null_references,
       count(DISTINCT ch.{ref}) FILTER (WHERE ch.{ref} IS NOT NULL AND p.k IS NULL) AS orphan_values
FROM (SELECT DISTINCT {key}, {ref} FROM {child}) ch
LEFT JOIN (SELECT DISTINCT {pkey} AS k FROM {parent}) p ON ch.{ref} = p.k
"""

# Orphan references per relationship.
REFERENTIAL_INTEGRITY_SQL = " UNION ALL ".join(
    _ORPHANS.format(name=n, key=k, ref=r, child=c, parent=p, pkey=pk)
    for n, c, k, r, p, pk in [
        ("loans.customer_id -> customers.customer_id", "loans", "loan_id", "customer_id", "customers", "customer_id"),
        ("loans.institution_id -> institutions.institution_id", "loans", "loan_id", "institution_id", "institutions",
         "institution_id"),
        ("payments.loan_id -> loans.loan_id", "payments", "payment_id", "loan_id", "loans", "loan_id"),
        ("customers.current_city -> markets.city", "customers", "customer_id", "current_city", "markets", "city"),
    ]
)

# Rows, distinct rows and distinct first-column keys of each lending table.
TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"count(DISTINCT {k}) AS distinct_keys FROM {t}"
    for t, k in [("markets", "state"), ("indicators", "state"), ("institutions", "institution_id"),
                 ("customers", "customer_id"), ("loans", "loan_id"), ("payments", "payment_id")]
)

# Re-sent rows, repeated and conflicting keys per feed.
DUPLICATE_ROWS_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows,
       (SELECT count(*) FROM (SELECT {k} FROM {t} GROUP BY {k} HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM (SELECT {k} FROM (SELECT DISTINCT * FROM {t}) GROUP BY {k} HAVING count(*) > 1)) AS conflicting_keys"""
    for t, k in [("customers", "customer_id"), ("loans", "loan_id"), ("payments", "payment_id")]
)

# Size and repeated keys of the two lookups.
LOOKUP_KEY_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS lookup_name, (SELECT count(*) FROM {t}) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT {a}, {b} FROM {t})) AS distinct_keys,
       (SELECT count(*) FROM (SELECT {a}, {b} FROM {t} GROUP BY ALL HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM {t} WHERE {a} IS NULL OR {b} IS NULL) AS null_key_rows"""
    for t, a, b in [("markets", "state", "city"), ("indicators", "state", "year")]
)

# Contact and profile defects of the customer master.
CUSTOMER_QUALITY_PROFILE_SQL = r"""
SELECT count(*) AS customers,
       count(*) FILTER (WHERE mobile_number IS NULL) AS null_mobile_numbers,
       count(*) FILTER (WHERE email IS NULL OR length(email) - length(replace(email, '@', '')) <> 1
                        OR lower(email) LIKE '%invalid') AS invalid_emails,
       count(*) FILTER (WHERE current_city <> regexp_replace(current_city, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'))
         AS padded_cities,
       count(*) FILTER (WHERE annual_income IS NULL) AS null_incomes,
       count(*) FILTER (WHERE cibil_score IS NULL) AS null_scores,
       count(*) FILTER (WHERE kyc_status IS NULL OR kyc_status <> 'Verified') AS kyc_not_verified
FROM (SELECT DISTINCT customer_id, mobile_number, email, current_city, annual_income, cibil_score, kyc_status FROM customers)
"""

# First five distinct loan rows by key.
TABLE_PREVIEW_SQL = "SELECT DISTINCT * FROM loans ORDER BY ALL LIMIT 5"

# The defaulted book.
LOANS_BY_STATUS_SQL = "SELECT DISTINCT * FROM loans WHERE current_loan_status = 'Defaulted'"

# Disbursed Active, Closed and Defaulted loans.
SERVICEABLE_LOANS_SQL = """
SELECT DISTINCT * FROM loans
WHERE current_loan_status IN ('Active', 'Closed', 'Defaulted') AND disbursement_date IS NOT NULL
"""

# Loans whose disbursement timing breaks policy.
DISBURSEMENT_LAG_EXCEPTIONS_SQL = """
WITH l AS (SELECT DISTINCT loan_id, application_date, disbursement_date, loan_status,
                  CAST(datediff('day', application_date, disbursement_date) AS INTEGER) AS lag_days
           FROM loans WHERE disbursement_date IS NOT NULL),
r AS (SELECT *, CASE WHEN lag_days < 0 THEN 'before application'
                     WHEN loan_status IS NULL OR loan_status <> 'Approved' THEN 'not approved'
                     WHEN lag_days < 15 OR lag_days > 59 THEN 'lag out of range' END AS reason FROM l)
SELECT loan_id, application_date, disbursement_date, lag_days, loan_status, reason FROM r WHERE reason IS NOT NULL
"""
