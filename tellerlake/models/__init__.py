"""Spark ML training and scoring for default, fraud, churn and customer behaviour models."""
