-- Rows per distinct non-NULL credit score, ascending.
SELECT credit_score, count(*) AS rows
FROM bank_customers
WHERE credit_score IS NOT NULL
GROUP BY credit_score
ORDER BY credit_score
