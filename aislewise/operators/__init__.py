"""Reusable DataFrame operators: cleaning, sampling, profiling, encoding, evaluation."""
