-- Prepared subscribers (cleaned, banded, de-duplicated), without the split column.
WITH cleaned AS (
    SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure,
           CASE WHEN tenure <= 12 THEN 'Tenure_0-12'
                WHEN tenure <= 24 THEN 'Tenure_12-24'
                WHEN tenure <= 48 THEN 'Tenure_24-48'
                WHEN tenure <= 60 THEN 'Tenure_48-60'
                WHEN tenure > 60 THEN 'Tenure_gt_60' END AS tenure_group,
           PhoneService, MultipleLines, InternetService,
           CASE WHEN OnlineSecurity = 'No internet service' THEN 'No' ELSE OnlineSecurity END AS OnlineSecurity,
           CASE WHEN OnlineBackup = 'No internet service' THEN 'No' ELSE OnlineBackup END AS OnlineBackup,
           CASE WHEN DeviceProtection = 'No internet service' THEN 'No' ELSE DeviceProtection END AS DeviceProtection,
           CASE WHEN TechSupport = 'No internet service' THEN 'No' ELSE TechSupport END AS TechSupport,
           CASE WHEN StreamingTV = 'No internet service' THEN 'No' ELSE StreamingTV END AS StreamingTV,
           CASE WHEN StreamingMovies = 'No internet service' THEN 'No' ELSE StreamingMovies END AS StreamingMovies,
           Contract, PaperlessBilling, PaymentMethod, MonthlyCharges,
           CASE WHEN regexp_matches(trim(TotalCharges), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
                 THEN CAST(trim(TotalCharges) AS FLOAT) END AS TotalCharges,
           Churn
    FROM churn_customers
),
prepared AS (
    SELECT DISTINCT * FROM cleaned
    WHERE customerID IS NOT NULL AND gender IS NOT NULL AND SeniorCitizen IS NOT NULL
      AND Partner IS NOT NULL AND Dependents IS NOT NULL AND tenure IS NOT NULL
      AND PhoneService IS NOT NULL AND MultipleLines IS NOT NULL AND InternetService IS NOT NULL
      AND OnlineSecurity IS NOT NULL AND OnlineBackup IS NOT NULL AND DeviceProtection IS NOT NULL
      AND TechSupport IS NOT NULL AND StreamingTV IS NOT NULL AND StreamingMovies IS NOT NULL
      AND Contract IS NOT NULL AND PaperlessBilling IS NOT NULL AND PaymentMethod IS NOT NULL
      AND MonthlyCharges IS NOT NULL AND NOT isnan(MonthlyCharges)
      AND TotalCharges IS NOT NULL AND NOT isnan(TotalCharges) AND Churn IS NOT NULL
)
SELECT * FROM prepared
