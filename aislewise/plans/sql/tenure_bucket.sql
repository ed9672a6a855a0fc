-- Each subscriber row with its right-closed tenure band.
SELECT customerID, tenure,
       CASE WHEN tenure <= 12 THEN 'Tenure_0-12'
            WHEN tenure <= 24 THEN 'Tenure_12-24'
            WHEN tenure <= 48 THEN 'Tenure_24-48'
            WHEN tenure <= 60 THEN 'Tenure_48-60'
            WHEN tenure > 60 THEN 'Tenure_gt_60' END AS tenure_group
FROM churn_customers
