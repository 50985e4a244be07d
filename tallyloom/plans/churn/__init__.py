"""Customer churn: feature preparation, classifiers and model comparison."""
