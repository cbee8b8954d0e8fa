"""Classifier fitting, persistence, scoring and tree rules on pyspark.ml."""
