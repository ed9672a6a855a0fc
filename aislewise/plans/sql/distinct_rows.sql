-- One copy of each distinct raw subscriber row (NULL matches NULL).
SELECT DISTINCT * FROM churn_customers
