"""sparktab: census-income classification workflow as Spark jobs.

Ingest and profiling, repeatable splits, K-Prototypes clustering and
cluster-based imputation, feature encoding, SMOTE oversampling, Spark ML
classifiers with stacking and cross-validated tuning, and grouped
evaluation metrics. Every step is a DataFrame transformation or a
``pyspark.ml`` stage; no step collects a dataset to the driver.
"""

__version__ = "0.1.0"
