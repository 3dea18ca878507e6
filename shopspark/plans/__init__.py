"""End-to-end jobs: cleaning, churn features, training set and model."""
