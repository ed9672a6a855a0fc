-- Raw subscriber rows without a NULL in any column or a NaN charge.
SELECT * FROM churn_customers
WHERE customerID IS NOT NULL AND gender IS NOT NULL AND SeniorCitizen IS NOT NULL
  AND Partner IS NOT NULL AND Dependents IS NOT NULL AND tenure IS NOT NULL
  AND PhoneService IS NOT NULL AND MultipleLines IS NOT NULL AND InternetService IS NOT NULL
  AND OnlineSecurity IS NOT NULL AND OnlineBackup IS NOT NULL AND DeviceProtection IS NOT NULL
  AND TechSupport IS NOT NULL AND StreamingTV IS NOT NULL AND StreamingMovies IS NOT NULL
  AND Contract IS NOT NULL AND PaperlessBilling IS NOT NULL AND PaymentMethod IS NOT NULL
  AND MonthlyCharges IS NOT NULL AND NOT isnan(MonthlyCharges)
  AND TotalCharges IS NOT NULL AND Churn IS NOT NULL
