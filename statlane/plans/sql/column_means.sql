-- Mean of each numeric customer column, NULL and NaN skipped.
SELECT 'line_no' AS column, avg(line_no) AS mean FROM bank_customers
UNION ALL
SELECT 'customer_id' AS column, avg(customer_id) AS mean FROM bank_customers
UNION ALL
SELECT 'credit_score' AS column, avg(credit_score) AS mean FROM bank_customers
UNION ALL
SELECT 'age' AS column, avg(age) AS mean FROM bank_customers
UNION ALL
SELECT 'tenure' AS column, avg(tenure) AS mean FROM bank_customers
UNION ALL
SELECT 'balance' AS column, avg(CASE WHEN isnan(balance) THEN NULL ELSE balance END) AS mean FROM bank_customers
UNION ALL
SELECT 'num_products' AS column, avg(num_products) AS mean FROM bank_customers
UNION ALL
SELECT 'has_card' AS column, avg(has_card) AS mean FROM bank_customers
UNION ALL
SELECT 'is_active' AS column, avg(is_active) AS mean FROM bank_customers
UNION ALL
SELECT 'estimated_salary' AS column, avg(CASE WHEN isnan(estimated_salary) THEN NULL ELSE estimated_salary END) AS mean FROM bank_customers
UNION ALL
SELECT 'exited' AS column, avg(exited) AS mean FROM bank_customers
