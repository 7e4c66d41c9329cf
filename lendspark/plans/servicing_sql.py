"""Reference SQL (DuckDB dialect) for the servicing and collections jobs, over views named after the tables."""

_PAY = """(SELECT DISTINCT payment_id, loan_id, payment_date, due_date, payment_amount, payment_sequence_number,
                  payment_method, payment_status FROM payments)"""

# Instalments due by 2024-06-30 for every disbursed Active, Closed or Defaulted loan.
INSTALLMENT_SCHEDULE_SQL = """
WITH l AS (
  SELECT DISTINCT loan_id, disbursement_date,
         CASE WHEN course_duration_months <= 24 THEN course_duration_months + 24 ELSE course_duration_months + 36 END AS term
  FROM loans
  WHERE current_loan_status IN ('Active', 'Closed', 'Defaulted') AND disbursement_date IS NOT NULL
    AND course_duration_months IS NOT NULL
),
n AS (SELECT *, least(CAST(floor(datediff('day', disbursement_date, DATE '2024-06-30') / 30) AS INTEGER), term) AS due FROM l)
SELECT loan_id, CAST(k AS INTEGER) AS payment_sequence_number, CAST(disbursement_date + CAST(30 * k AS INTEGER) AS DATE) AS due_date
FROM n, range(1, due + 1) t(k)
WHERE due >= 1
"""

# The ledger as a recursive fold over each loan's ordered payments.
AMORTIZATION_LEDGER_SQL = f"""
WITH RECURSIVE l AS (SELECT DISTINCT loan_id, loan_amount, base_interest_rate FROM loans WHERE loan_amount > 0),
o AS (
  SELECT p.*, row_number() OVER (PARTITION BY p.loan_id
                                 ORDER BY p.payment_sequence_number NULLS LAST, p.payment_date, p.payment_id) AS k
  FROM {_PAY} p WHERE p.loan_id IN (SELECT loan_id FROM l)
),
led(loan_id, k, interest, principal, balance, r) AS (
  SELECT loan_id, CAST(0 AS BIGINT), CAST(0 AS DOUBLE), CAST(0 AS DOUBLE), CAST(loan_amount AS DOUBLE),
         CAST(base_interest_rate AS DOUBLE) / 1200.0 FROM l
  UNION ALL
  SELECT o.loan_id, o.k,
         CASE WHEN o.payment_status = 'Successful' THEN led.balance * led.r ELSE 0.0 END,
         CASE WHEN o.payment_status = 'Successful'
              THEN least(CAST(o.payment_amount AS DOUBLE) - led.balance * led.r, led.balance) ELSE 0.0 END,
         led.balance - CASE WHEN o.payment_status = 'Successful'
              THEN least(CAST(o.payment_amount AS DOUBLE) - led.balance * led.r, led.balance) ELSE 0.0 END,
         led.r
  FROM led JOIN o ON o.loan_id = led.loan_id AND o.k = led.k + 1
  WHERE led.k = 0 OR led.balance > 100
)
SELECT o.payment_id, o.loan_id, o.payment_sequence_number, o.payment_date, o.payment_amount,
       round(led.interest, 2) AS interest_amount, round(led.principal, 2) AS principal_amount,
       round(led.balance, 2) AS total_outstanding_principal
FROM led JOIN o ON o.loan_id = led.loan_id AND o.k = led.k
WHERE led.k > 0
"""

# Outstanding principal, applied payments and interest paid per serviceable loan.
LOAN_BALANCES_SQL = f"""
WITH led AS ({AMORTIZATION_LEDGER_SQL}),
b AS (SELECT DISTINCT loan_id, loan_amount FROM loans
      WHERE loan_amount > 0 AND current_loan_status IN ('Active', 'Closed', 'Defaulted')),
last AS (SELECT loan_id, arg_max(total_outstanding_principal, payment_sequence_number_key) AS outstanding,
                count(*) FILTER (WHERE payment_status = 'Successful') AS applied, sum(interest_amount) AS interest_paid
         FROM (SELECT led.*, p.payment_status,
                      row_number() OVER (PARTITION BY led.loan_id ORDER BY led.payment_sequence_number NULLS LAST,
                                         led.payment_date, led.payment_id) AS payment_sequence_number_key
               FROM led JOIN {_PAY} p USING (payment_id))
         GROUP BY loan_id)
SELECT b.loan_id, coalesce(last.outstanding, CAST(b.loan_amount AS DOUBLE)) AS outstanding_principal,
       coalesce(last.applied, 0) AS applied_payments, coalesce(last.interest_paid, 0.0) AS interest_paid,
       coalesce(last.outstanding, CAST(b.loan_amount AS DOUBLE)) <= 100 AS paid_off
FROM b LEFT JOIN last USING (loan_id)
"""

# Days late and penalty per payment with a due date.
LATE_PENALTIES_SQL = f"""
SELECT payment_id, loan_id, CAST(datediff('day', due_date, payment_date) AS INTEGER) AS days_early_late,
       CAST(100 * greatest(datediff('day', due_date, payment_date), 0) AS DECIMAL(15,2)) AS penalty_amount
FROM {_PAY} WHERE due_date IS NOT NULL
"""

# Outcome label per payment of a known loan.
PAYMENT_OUTCOMES_SQL = f"""
SELECT p.payment_id, p.loan_id,
       CASE WHEN p.payment_status = 'Failed' THEN 'failed'
            WHEN p.payment_status = 'Pending' THEN 'pending'
            WHEN p.payment_status IS NULL OR p.payment_status <> 'Successful' THEN NULL
            WHEN p.payment_amount < l.emi_amount THEN 'partial'
            WHEN p.payment_date > p.due_date THEN 'late'
            ELSE 'on time' END AS outcome
FROM {_PAY} p JOIN (SELECT DISTINCT loan_id, emi_amount FROM loans) l ON p.loan_id = l.loan_id
"""

# Observed against expected punctuality per credit profile.
PAYMENT_BEHAVIOR_BY_PROFILE_SQL = f"""
SELECT c.customer_profile, count(*) AS payments,
       count(*) FILTER (WHERE p.payment_date <= p.due_date) / count(*) AS on_time_share,
       CAST(greatest(max(datediff('day', p.due_date, p.payment_date)), 0) AS INTEGER) AS max_days_late,
       CASE c.customer_profile WHEN 'excellent' THEN 0.95 WHEN 'good' THEN 0.85 WHEN 'fair' THEN 0.70 ELSE 0.50 END
         AS expected_on_time_share,
       CASE c.customer_profile WHEN 'excellent' THEN 7 WHEN 'good' THEN 15 WHEN 'fair' THEN 30 ELSE 60 END
         AS expected_max_days_late
FROM {_PAY} p
JOIN (SELECT DISTINCT loan_id, customer_id FROM loans) l ON p.loan_id = l.loan_id
JOIN (SELECT DISTINCT customer_id, customer_profile FROM customers) c ON l.customer_id = c.customer_id
WHERE p.due_date IS NOT NULL
GROUP BY c.customer_profile
"""

# Lateness in exam season against the rest of the year.
SEASONAL_LATENESS_SQL = f"""
SELECT CASE WHEN month(due_date) IN (3, 4) THEN 'exam' ELSE 'other' END AS season, count(*) AS payments,
       count(*) FILTER (WHERE payment_date > due_date) AS late,
       count(*) FILTER (WHERE payment_date > due_date) / count(*) AS late_share,
       avg(datediff('day', due_date, payment_date)) AS mean_delay_days
FROM {_PAY} WHERE due_date IS NOT NULL GROUP BY 1
"""

# Scheduled instalments reconciled with payments.
MISSED_INSTALLMENTS_SQL = f"""
WITH s AS ({INSTALLMENT_SCHEDULE_SQL}),
a AS (SELECT loan_id, payment_sequence_number,
             sum(payment_amount) FILTER (WHERE payment_status = 'Successful') AS paid,
             count(*) AS attempts, count(*) FILTER (WHERE payment_status = 'Successful') AS ok
      FROM {_PAY} GROUP BY ALL),
e AS (SELECT DISTINCT loan_id, emi_amount FROM loans)
SELECT s.loan_id, s.payment_sequence_number, s.due_date, CAST(coalesce(a.paid, 0) AS DECIMAL(25,2)) AS paid_amount,
       coalesce(a.attempts, 0) AS attempts,
       CASE WHEN coalesce(a.ok, 0) = 0 THEN 'missed' WHEN coalesce(a.paid, 0) < e.emi_amount THEN 'short' ELSE 'paid' END
         AS status
FROM s LEFT JOIN a ON s.loan_id = a.loan_id AND s.payment_sequence_number = a.payment_sequence_number
LEFT JOIN e ON s.loan_id = e.loan_id
"""

# Per-loan payment totals.
PAYMENT_SUMMARY_SQL = f"""
SELECT loan_id, max(payment_date) AS last_payment_date, max(payment_sequence_number) AS last_payment_sequence,
       CAST(sum(payment_amount) AS DECIMAL(25,2)) AS total_paid, count(*) AS payments
FROM {_PAY} GROUP BY loan_id
"""

# Instalments paid or attempted more than once, and re-sent rows.
DUPLICATE_PAYMENTS_REPORT_SQL = """
WITH per_id AS (SELECT loan_id, payment_sequence_number, payment_id, payment_amount, payment_status, count(*) AS copies
                FROM payments WHERE payment_sequence_number IS NOT NULL GROUP BY ALL)
SELECT loan_id, payment_sequence_number, count(*) AS payment_ids,
       count(*) FILTER (WHERE payment_status = 'Successful') AS successful,
       sum(copies) - count(*) AS resent_rows, CAST(sum(payment_amount) AS DECIMAL(25,2)) AS total_paid
FROM per_id GROUP BY loan_id, payment_sequence_number
HAVING count(*) >= 2 OR sum(copies) - count(*) >= 1
"""

# Keys and transaction references per instalment.
PAYMENT_REFERENCES_SQL = """
SELECT loan_id, payment_sequence_number, loan_id * 1000 + payment_sequence_number AS payment_key,
       'TXN' || CASE WHEN length(CAST(loan_id * 1000 + payment_sequence_number AS VARCHAR)) >= 10
                     THEN CAST(loan_id * 1000 + payment_sequence_number AS VARCHAR)
                     ELSE lpad(CAST(loan_id * 1000 + payment_sequence_number AS VARCHAR), 10, '0') END
         AS transaction_reference
FROM (SELECT DISTINCT loan_id, payment_sequence_number FROM payments WHERE payment_sequence_number BETWEEN 1 AND 999)
"""

_REGISTER_BODY = f"""
d AS (SELECT DISTINCT loan_id, customer_id, loan_amount, disbursement_date FROM loans WHERE current_loan_status = 'Defaulted'),
s AS (SELECT loan_id, max(payment_date) AS last_payment_date, max(payment_sequence_number) AS last_payment_sequence,
             CAST(sum(payment_amount) AS DECIMAL(25,2)) AS total_paid FROM {_PAY} GROUP BY loan_id),
r1 AS (SELECT d.*, s.last_payment_date, s.last_payment_sequence, s.total_paid,
              CAST(coalesce(s.last_payment_date + 60, d.disbursement_date + 90) AS DATE) AS default_date
       FROM d LEFT JOIN s USING (loan_id)),
r2 AS (SELECT *, CAST(datediff('day', default_date, DATE '2024-06-30') AS INTEGER) AS dpd_days,
              CAST(loan_amount - coalesce(total_paid, 0) AS DECIMAL(25,2)) AS default_amount FROM r1),
r3 AS (SELECT *,
         CASE WHEN dpd_days <= 30 THEN '0-30 DPD' WHEN dpd_days <= 60 THEN '31-60 DPD' WHEN dpd_days <= 90 THEN '61-90 DPD'
              WHEN dpd_days <= 180 THEN '91-180 DPD' ELSE '180+ DPD' END AS default_bucket,
         CASE WHEN dpd_days <= 30 THEN 'Early Collection' WHEN dpd_days <= 90 THEN 'Primary Collection'
              WHEN dpd_days <= 180 THEN 'Secondary Collection' ELSE 'Legal Action' END AS collection_stage,
         CASE WHEN dpd_days <= 30 THEN 85.0 WHEN dpd_days <= 60 THEN 60.0 WHEN dpd_days <= 90 THEN 35.0
              WHEN dpd_days <= 180 THEN 20.0 ELSE 7.5 END AS recovery_percentage
       FROM r2),
reg AS (SELECT *, CAST(round(default_amount * CAST(recovery_percentage AS DECIMAL(10,6)) / 100, 2) AS DECIMAL(25,2))
                  AS total_recovered_amount FROM r3)"""

# The defaults and collections register at position 0.5.
COLLECTIONS_REGISTER_SQL = f"""
WITH {_REGISTER_BODY}
SELECT loan_id, last_payment_date, last_payment_sequence, total_paid, default_date, dpd_days, default_bucket,
       default_amount, collection_stage, recovery_percentage, total_recovered_amount FROM reg
"""

# Default reason per defaulted loan from timing, profile and a keyed draw.
DEFAULT_REASONS_SQL = f"""
WITH {_REGISTER_BODY},
c AS (SELECT DISTINCT customer_id, customer_profile FROM customers),
u AS (SELECT reg.loan_id, reg.default_date, c.customer_profile,
             (CAST(('0x' || substr(md5('42:reason:' || CAST(reg.loan_id AS VARCHAR)), 1, 8)) AS UBIGINT) + 0.5)
               / 4294967296.0 AS u
      FROM reg LEFT JOIN c ON reg.customer_id = c.customer_id)
SELECT loan_id, default_date, customer_profile,
       CASE WHEN year(default_date) IN (2020, 2021) THEN 'Job Loss'
            WHEN customer_profile = 'poor' THEN 'Income Reduction'
            WHEN month(default_date) IN (3, 4) THEN 'Course Dropout'
            ELSE ['Family Issues', 'Medical Emergency', 'Business Failure', 'Other'][CAST(floor(4 * u) AS INTEGER) + 1] END
         AS primary_default_reason
FROM u
"""

# Register totals per days-past-due bucket.
DPD_BUCKET_SUMMARY_SQL = f"""
WITH {_REGISTER_BODY}
SELECT default_bucket, count(*) AS loans, CAST(sum(default_amount) AS DECIMAL(25,2)) AS exposure,
       CAST(sum(total_recovered_amount) AS DECIMAL(25,2)) AS expected_recovery,
       CAST(sum(default_amount) - sum(total_recovered_amount) AS DECIMAL(25,2)) AS net_loss,
       avg(dpd_days) AS mean_dpd_days
FROM reg GROUP BY default_bucket
"""

# Register totals per collection stage.
COLLECTION_STAGE_SUMMARY_SQL = f"""
WITH {_REGISTER_BODY}
SELECT collection_stage, count(*) AS loans, count(*) FILTER (WHERE last_payment_date IS NULL) AS never_paid,
       CAST(sum(default_amount) AS DECIMAL(25,2)) AS exposure, min(default_date) AS oldest_default_date,
       max(default_date) AS newest_default_date
FROM reg GROUP BY collection_stage
"""

# Defaulted loans without a successful payment.
NEVER_PAID_DEFAULTS_SQL = f"""
SELECT d.loan_id, d.customer_id, d.institution_id, d.loan_amount, d.disbursement_date,
       (SELECT count(*) FROM {_PAY} p WHERE p.loan_id = d.loan_id) AS attempts
FROM (SELECT DISTINCT loan_id, customer_id, institution_id, loan_amount, disbursement_date FROM loans
      WHERE current_loan_status = 'Defaulted') d
WHERE NOT EXISTS (SELECT 1 FROM {_PAY} p WHERE p.loan_id = d.loan_id AND p.payment_status = 'Successful')
"""
