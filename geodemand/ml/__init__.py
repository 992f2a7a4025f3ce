"""Neural network regression on Spark, including feature encoding, data splitting, scoring and model explanation."""
