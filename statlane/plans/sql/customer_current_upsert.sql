-- Each customer's row with the latest extract time; rows tied on it are identical copies.
SELECT line_no, customer_id, surname, credit_score, geography, gender, age, tenure, balance,
       num_products, has_card, is_active, estimated_salary, exited, extracted_at
FROM bank_customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC) = 1
