-- Raw TotalCharges text next to its float value; non-numbers become NULL.
SELECT customerID, TotalCharges AS TotalCharges_raw,
       CASE WHEN regexp_matches(trim(TotalCharges), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
                 THEN CAST(trim(TotalCharges) AS FLOAT) END AS TotalCharges
FROM churn_customers
