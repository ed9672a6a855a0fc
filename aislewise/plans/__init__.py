"""The workloads as DataFrame plans: inventory, reorder and churn."""
