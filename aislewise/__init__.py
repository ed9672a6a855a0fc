"""aislewise: retail and subscriber analytics written as Spark DataFrame jobs.

Three workloads share one package:

* inventory -- each product's weekday sales figure against its own weekday average;
* reorder   -- purchase-history features and a classifier that predicts which previously
  bought products will be in a shopper's next basket;
* churn     -- cleaning, banding and a classifier that predicts subscriber churn.

Every job is a function from DataFrames to DataFrames, so Catalyst plans the whole job;
``aislewise.jobs`` wires the jobs to Parquet inputs and stored stage tables.
"""

__version__ = "0.1.0"
