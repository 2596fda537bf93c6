"""Training data, classifiers and anomaly detectors. Fitting produces ``pyspark.ml`` models."""
