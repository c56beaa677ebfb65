"""Retention operators: DataFrame in, DataFrame out; inputs are never modified."""
