"""Reusable DataFrame operators: dedup, quantiles, outliers, imputation, scaling, sampling."""
