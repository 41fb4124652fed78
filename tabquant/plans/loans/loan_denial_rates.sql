-- Denials among decided applications, copies counted once.
WITH decided AS (
  SELECT record_id, any_value(lower(trim(action_taken_name))) AS action, any_value(lower(trim(loan_type_name))) AS loan_type,
         any_value(lower(trim(applicant_ethnicity_name))) AS ethnicity
  FROM loan_records GROUP BY record_id),
counts AS (
  SELECT loan_type, ethnicity, count(*) AS n_decided,
         count(*) FILTER (action = 'application denied by financial institution') AS n_denied
  FROM decided
  WHERE action IN ('loan originated', 'application approved but not accepted', 'application denied by financial institution')
    AND loan_type <> '' AND ethnicity <> ''
  GROUP BY loan_type, ethnicity),
types AS (SELECT loan_type, sum(n_denied) / sum(n_decided) AS rate FROM counts GROUP BY loan_type)
SELECT c.loan_type, c.ethnicity, n_decided, n_denied, n_denied / n_decided AS denial_rate,
       CASE WHEN rate > 0 THEN n_denied / n_decided / rate END AS rate_ratio
FROM counts c JOIN types t ON t.loan_type = c.loan_type
