"""Reading raw inputs and storing stage tables and models."""
