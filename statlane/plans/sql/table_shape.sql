-- Row count and column count of the customer table.
SELECT (SELECT count(*) FROM bank_customers) AS rows,
       (SELECT count(*) FROM (DESCRIBE bank_customers))::INTEGER AS columns
