"""Reference SQL (DuckDB dialect) for the underwriting jobs, over views named after the tables."""

_U = "(CAST(('0x' || substr(md5('42:{tag}:' || CAST(l.loan_id AS VARCHAR)), 1, 8)) AS UBIGINT) + 0.5) / 4294967296.0"

_APPS = """(SELECT DISTINCT loan_id, customer_id, requested_amount, base_interest_rate, application_date,
                   course_duration_months, loan_status, loan_amount, emi_amount, disbursement_date,
                   current_loan_status FROM loans)"""
_PEOPLE = "(SELECT DISTINCT customer_id, cibil_score, customer_profile, annual_income FROM customers)"

_PROBABILITY = """CASE WHEN c.cibil_score >= 750 THEN 0.95 WHEN c.cibil_score >= 650 THEN 0.80
                       WHEN c.cibil_score >= 550 THEN 0.60 ELSE 0.30 END"""

# Keyed credit decision per application.
APPROVAL_DECISIONS_SQL = f"""
SELECT l.loan_id, c.cibil_score, {_PROBABILITY} AS approval_probability, {_U.format(tag='approve')} AS draw,
       CASE WHEN {_U.format(tag='approve')} < {_PROBABILITY} THEN 'Approved' ELSE 'Rejected' END AS decision
FROM {_APPS} l LEFT JOIN {_PEOPLE} c ON l.customer_id = c.customer_id
"""

_MONTHS = """(datediff('month', d, DATE '2024-06-30')
   + CASE WHEN day(DATE '2024-06-30') = day(d) OR (DATE '2024-06-30' = last_day(DATE '2024-06-30') AND d = last_day(d)) THEN 0
          ELSE (day(DATE '2024-06-30') - day(d)) / 31.0 END)"""

# The approved, sized, priced, dated and aged loan book.
UNDERWRITE_APPLICATIONS_SQL = f"""
WITH a AS (
  SELECT l.loan_id, l.customer_id, l.requested_amount, l.base_interest_rate, l.application_date,
         c.customer_profile, c.annual_income,
         CASE WHEN l.course_duration_months <= 24 THEN l.course_duration_months + 24
              ELSE l.course_duration_months + 36 END AS term,
         CASE c.customer_profile WHEN 'excellent' THEN 'Low' WHEN 'good' THEN 'Medium' WHEN 'fair' THEN 'High'
              ELSE 'Critical' END AS risk_category,
         CAST(l.application_date + CAST(floor(45 * {_U.format(tag='disburse')} + 15) AS INTEGER) AS DATE) AS d,
         {_U.format(tag='default')} AS u_default
  FROM {_APPS} l LEFT JOIN {_PEOPLE} c ON l.customer_id = c.customer_id
  WHERE {_U.format(tag='approve')} < {_PROBABILITY}
),
b AS (
  SELECT *, CAST(round(CASE WHEN annual_income IS NULL THEN requested_amount
                            ELSE least(requested_amount, annual_income * 2.5) END, 2) AS DECIMAL(15,2)) AS sanctioned,
         CAST(base_interest_rate AS DOUBLE) / 1200.0 AS r,
         round({_MONTHS}, 8) AS months
  FROM a
)
SELECT loan_id, customer_id, sanctioned AS sanctioned_amount, risk_category, CAST(term AS INTEGER) AS loan_term_months,
       CAST(round(CASE WHEN r = 0 THEN CAST(sanctioned AS DOUBLE) / term
                       ELSE CAST(sanctioned AS DOUBLE) * r * pow(1 + r, term) / (pow(1 + r, term) - 1) END, 2)
            AS DECIMAL(15,2)) AS emi_amount,
       d AS disbursement_date,
       CASE WHEN months < 0 THEN 'Sanctioned'
            WHEN u_default < CASE risk_category WHEN 'Low' THEN 0.03 WHEN 'Medium' THEN 0.08 WHEN 'High' THEN 0.18 ELSE 0.35 END
              THEN 'Defaulted'
            WHEN months >= term THEN 'Closed' ELSE 'Active' END AS current_loan_status
FROM b
"""

# Observed against expected approval rate per score band.
APPROVAL_RATE_BY_SCORE_BAND_SQL = f"""
WITH a AS (
  SELECT l.loan_id, l.loan_status,
         CASE WHEN c.cibil_score IS NULL THEN 'unknown' WHEN c.cibil_score >= 750 THEN '750+'
              WHEN c.cibil_score >= 650 THEN '650-749' WHEN c.cibil_score >= 550 THEN '550-649' ELSE 'below 550' END AS score_band
  FROM {_APPS} l LEFT JOIN {_PEOPLE} c ON l.customer_id = c.customer_id
)
SELECT score_band, count(*) AS applications,
       count(*) FILTER (WHERE loan_status IN ('Approved', 'Rejected')) AS decided,
       count(*) FILTER (WHERE loan_status = 'Approved') AS approved,
       CASE WHEN count(*) FILTER (WHERE loan_status IN ('Approved', 'Rejected')) > 0
            THEN count(*) FILTER (WHERE loan_status = 'Approved') / count(*) FILTER (WHERE loan_status IN ('Approved', 'Rejected')) END
         AS observed_rate,
       CASE score_band WHEN '750+' THEN 0.95 WHEN '650-749' THEN 0.80 WHEN '550-649' THEN 0.60 ELSE 0.30 END AS expected_rate,
       CASE WHEN count(*) FILTER (WHERE loan_status IN ('Approved', 'Rejected')) > 0
            THEN count(*) FILTER (WHERE loan_status = 'Approved') / count(*) FILTER (WHERE loan_status IN ('Approved', 'Rejected')) END
         - CASE score_band WHEN '750+' THEN 0.95 WHEN '650-749' THEN 0.80 WHEN '550-649' THEN 0.60 ELSE 0.30 END AS gap
FROM a GROUP BY score_band
"""

# Income-capped rule amount against the recorded amount of approved loans.
SANCTIONED_AMOUNTS_SQL = f"""
SELECT l.loan_id, l.requested_amount, c.annual_income,
       CAST(round(CASE WHEN c.annual_income IS NULL THEN l.requested_amount
                       ELSE least(l.requested_amount, c.annual_income * 2.5) END, 2) AS DECIMAL(15,2)) AS rule_amount,
       coalesce(c.annual_income IS NOT NULL AND c.annual_income * 2.5 < l.requested_amount, false) AS capped,
       l.loan_amount,
       CAST(l.loan_amount - round(CASE WHEN c.annual_income IS NULL THEN l.requested_amount
                       ELSE least(l.requested_amount, c.annual_income * 2.5) END, 2) AS DECIMAL(16,2)) AS excess,
       coalesce(l.loan_amount > 3 * c.annual_income, false) AS above_three_incomes
FROM {_APPS} l LEFT JOIN {_PEOPLE} c ON l.customer_id = c.customer_id
WHERE l.loan_status = 'Approved'
"""

# Rule instalment against the recorded instalment.
EMI_RECALCULATION_SQL = """
WITH l AS (
  SELECT DISTINCT loan_id, loan_amount, emi_amount, CAST(base_interest_rate AS DOUBLE) / 1200.0 AS r,
         CASE WHEN course_duration_months <= 24 THEN course_duration_months + 24 ELSE course_duration_months + 36 END AS n
  FROM loans WHERE loan_amount > 0
),
e AS (SELECT *, round(CASE WHEN r = 0 THEN CAST(loan_amount AS DOUBLE) / n
                           ELSE CAST(loan_amount AS DOUBLE) * r * pow(1 + r, n) / (pow(1 + r, n) - 1) END, 2) AS rule_emi
      FROM l)
SELECT loan_id, CAST(n AS INTEGER) AS loan_term_months, r AS monthly_interest_rate, rule_emi, emi_amount AS recorded_emi,
       CAST(emi_amount AS DOUBLE) - rule_emi AS emi_difference, coalesce(emi_amount > loan_amount, false) AS emi_exceeds_amount
FROM e
"""

# Derived against recorded lifecycle status of disbursed approved loans.
LOAN_LIFECYCLE_SQL = f"""
WITH l AS (
  SELECT DISTINCT loan_id, disbursement_date AS d, current_loan_status,
         CASE WHEN course_duration_months <= 24 THEN course_duration_months + 24 ELSE course_duration_months + 36 END AS term
  FROM loans WHERE loan_status = 'Approved' AND disbursement_date IS NOT NULL
),
m AS (SELECT *, round({_MONTHS}, 8) AS months FROM l),
s AS (SELECT *, CASE WHEN months < 0 THEN 'Sanctioned' WHEN current_loan_status = 'Defaulted' THEN 'Defaulted'
                     WHEN months >= term THEN 'Closed' ELSE 'Active' END AS derived_status FROM m)
SELECT loan_id, months AS months_since_disbursement, CAST(term AS INTEGER) AS loan_term_months, derived_status,
       current_loan_status AS recorded_status, coalesce(derived_status = current_loan_status, false) AS agrees
FROM s
"""

# Observed against assumed default rate per risk category.
RISK_CATEGORY_PERFORMANCE_SQL = f"""
WITH a AS (
  SELECT l.loan_id, l.current_loan_status, l.loan_amount,
         CASE c.customer_profile WHEN 'excellent' THEN 'Low' WHEN 'good' THEN 'Medium' WHEN 'fair' THEN 'High'
              ELSE 'Critical' END AS risk_category
  FROM {_APPS} l LEFT JOIN {_PEOPLE} c ON l.customer_id = c.customer_id
  WHERE l.current_loan_status IN ('Active', 'Closed', 'Defaulted')
)
SELECT risk_category, count(*) AS loans, count(*) FILTER (WHERE current_loan_status = 'Defaulted') AS defaulted,
       count(*) FILTER (WHERE current_loan_status = 'Defaulted') / count(*) AS observed_default_rate,
       CASE risk_category WHEN 'Low' THEN 0.03 WHEN 'Medium' THEN 0.08 WHEN 'High' THEN 0.18 ELSE 0.35 END
         AS expected_default_rate,
       CAST(sum(loan_amount) AS DECIMAL(25,2)) AS exposure
FROM a GROUP BY risk_category
"""
