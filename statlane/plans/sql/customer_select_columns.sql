-- The customer table projected to age and credit score.
SELECT age, credit_score FROM bank_customers
