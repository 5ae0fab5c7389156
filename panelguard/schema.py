"""Declared schemas of the tables the jobs read.

Reading with a declared schema instead of an inferred one keeps column types
stable across files and lets the Parquet scan read only the named columns.
"""

from pyspark.sql import types as T

from . import ANALYTES

PARAM = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("value", T.DoubleType())]
)

PANEL_RESULTS = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("accession", T.StringType()),
        T.StructField("patient_ref", T.StringType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("analyzer", T.StringType()),
        T.StructField("collected_at", T.TimestampType()),
        T.StructField("resulted_at", T.TimestampType()),
    ]
    + [T.StructField(a, T.DoubleType()) for a in ANALYTES]
    + [
        T.StructField("cont", T.StringType()),
        T.StructField("hemolysis_index", T.IntegerType()),
        T.StructField("comment", T.StringType()),
    ]
)

FEATURE_SPLITS = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
        T.StructField("label", T.DoubleType()),
    ]
)

MODEL_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("model_kind", T.StringType()),
        T.StructField("scored_split", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("params", T.ArrayType(PARAM)),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("note", T.StringType()),
    ]
)

MODEL_SCORES = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("sample_id", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("label", T.LongType()),
    ]
)

SEARCH_TRIALS = T.StructType(
    [
        T.StructField("search_id", T.LongType()),
        T.StructField("trial", T.IntegerType()),
        T.StructField("model_kind", T.StringType()),
        T.StructField("params", T.ArrayType(PARAM)),
        T.StructField("objective", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)

SITES = T.StructType(
    [
        T.StructField("site_id", T.LongType()),
        T.StructField("site_code", T.StringType()),
        T.StructField("site_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("beds", T.IntegerType()),
        T.StructField("opened_at", T.TimestampType()),
    ]
)

MIXTURE_COMPONENTS = T.StructType(
    [
        T.StructField("mixture_id", T.LongType()),
        T.StructField("component", T.IntegerType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("mean", T.ArrayType(T.DoubleType())),
        T.StructField("cov", T.ArrayType(T.ArrayType(T.DoubleType()))),
    ]
)

SAVED_NETWORKS = T.StructType(
    [
        T.StructField("net_id", T.LongType()),
        T.StructField("role", T.StringType()),
        T.StructField("layer", T.IntegerType()),
        T.StructField("n_in", T.IntegerType()),
        T.StructField("n_out", T.IntegerType()),
        T.StructField("activation", T.StringType()),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
        T.StructField("bias", T.ArrayType(T.DoubleType())),
        T.StructField("in_mean", T.ArrayType(T.DoubleType())),
        T.StructField("in_std", T.ArrayType(T.DoubleType())),
    ]
)

TABLES = {
    "panel_results": PANEL_RESULTS,
    "feature_splits": FEATURE_SPLITS,
    "model_runs": MODEL_RUNS,
    "model_scores": MODEL_SCORES,
    "search_trials": SEARCH_TRIALS,
    "sites": SITES,
    "mixture_components": MIXTURE_COMPONENTS,
    "saved_networks": SAVED_NETWORKS,
}

# The cleaned panel: key, eight analytes, encoded label.
CLEAN_PANEL = T.StructType(
    [T.StructField("sample_id", T.LongType())]
    + [T.StructField(a, T.DoubleType()) for a in ANALYTES]
    + [T.StructField("label", T.LongType())]
)
