"""Declared schemas and column names of the census workflow's tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 survey fields under the workflow's names, in their fixed order.
WORKFLOW_FIELDS = [
    "age", "workclass", "final_weight", "education", "education_num",
    "marital_status", "occupation", "relationship", "race", "sex",
    "capital_gain", "capital_loss", "hours_per_week", "native_country", "income",
]

# Stored names that differ from the workflow's names.
STORED_TO_WORKFLOW = {"fnlwgt": "final_weight", "educational_num": "education_num", "gender": "sex"}

TARGET = "income"
POSITIVE_CLASS = ">50K"
NEGATIVE_CLASS = "<=50K"
CLASSES = [POSITIVE_CLASS, NEGATIVE_CLASS]
MISSING_MARKER = "?"

# Numeric and categorical feature fields, income excluded.
NUMERIC_FEATURES = ["age", "final_weight", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
CATEGORICAL_FEATURES = [
    "education", "marital_status", "relationship", "race", "sex",
    "workclass", "occupation", "native_country",
]

CENSUS_RECORDS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("interviewed_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("workclass", T.StringType()),
    T.StructField("fnlwgt", T.LongType()),
    T.StructField("education", T.StringType()),
    T.StructField("educational_num", T.IntegerType()),
    T.StructField("marital_status", T.StringType()),
    T.StructField("occupation", T.StringType()),
    T.StructField("relationship", T.StringType()),
    T.StructField("race", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("capital_gain", T.IntegerType()),
    T.StructField("capital_loss", T.IntegerType()),
    T.StructField("hours_per_week", T.IntegerType()),
    T.StructField("native_country", T.StringType()),
    T.StructField("income", T.StringType()),
])

# The survey fields alone, as delivered in CSV files.
SURVEY_CSV = T.StructType(CENSUS_RECORDS.fields[4:])

IMPUTED_ROWS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("split", T.StringType()),
    T.StructField("age", T.LongType()),
    T.StructField("final_weight", T.LongType()),
    T.StructField("education", T.StringType()),
    T.StructField("education_num", T.LongType()),
    T.StructField("marital_status", T.StringType()),
    T.StructField("relationship", T.StringType()),
    T.StructField("race", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("capital_gain", T.LongType()),
    T.StructField("capital_loss", T.LongType()),
    T.StructField("hours_per_week", T.LongType()),
    T.StructField("workclass", T.StringType()),
    T.StructField("occupation", T.StringType()),
    T.StructField("native_country", T.StringType()),
    T.StructField("income", T.StringType()),
])

SCORING_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("payload", T.StringType()),
])

MODEL_SCORES = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("setting_id", T.LongType()),
    T.StructField("record_id", T.LongType()),
    T.StructField("label", T.DoubleType()),
    T.StructField("probability", T.ArrayType(T.DoubleType())),
    T.StructField("raw_prediction", T.ArrayType(T.DoubleType())),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

PARAMS = T.StructType([
    T.StructField("max_iter", T.IntegerType()),
    T.StructField("reg_param", T.DoubleType()),
    T.StructField("elastic_net_param", T.DoubleType()),
    T.StructField("tol", T.DoubleType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("aggregation_depth", T.IntegerType()),
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("max_bins", T.IntegerType()),
    T.StructField("min_instances_per_node", T.IntegerType()),
    T.StructField("impurity", T.StringType()),
    T.StructField("num_trees", T.IntegerType()),
    T.StructField("feature_subset_strategy", T.StringType()),
    T.StructField("subsampling_rate", T.DoubleType()),
])

PARAM_GRID = T.StructType([
    T.StructField("setting_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("purpose", T.StringType()),
    T.StructField("params", PARAMS),
])

EMBEDDINGS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])

# Model families in stacking order, with the column suffix of their class-1 probability.
BASE_MODELS = ["logistic_regression", "decision_tree", "random_forest"]
META_MODEL = "gbt_classifier"
