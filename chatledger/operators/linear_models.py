"""Fit a linear model on the labelled rows of a table and score every row.

String features are target encoded: each category, however rare, is replaced by its mean training
label minus the global mean, smoothed towards 0 for small categories. Numeric nulls are imputed
with 0, so centre the numeric features. Fitting solves the normal equations, which takes one pass
over the data, or a few for a binary label.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatledger.operators.lookups import Lookup
from chatledger.runtime.parallel import run_together
from chatledger.runtime.scratch import materialize_measured


def predict_probability(
    df: DataFrame, features: Sequence[str], label: Column, l2_penalty: float = 10.0
) -> DataFrame:
    """Add ``prediction``: the probability that ``label`` is true, trained on non-null labels."""
    return _fit_and_score(df, features, label, "binomial", l2_penalty, uninformed=0.5)


def predict_value(
    df: DataFrame, features: Sequence[str], label: Column, l2_penalty: float = 5.0
) -> DataFrame:
    """Add ``prediction``: the expected value of ``label``, trained on non-null labels."""
    return _fit_and_score(df, features, label, "gaussian", l2_penalty, uninformed=0.0)


def _fit_and_score(
    df: DataFrame,
    features: Sequence[str],
    label: Column,
    family: str,
    l2_penalty: float,
    uninformed: float,
) -> DataFrame:
    """Fit a ridge GLM and score every row, predicting ``uninformed`` if there are no labels.

    ``l2_penalty`` has the weight of that many training rows, so its effect shrinks as data grows.
    """
    labelled = df.withColumn("_label", label.cast("double"))
    materialized, label_cnt, min_label, mean_label, max_label = materialize_measured(
        labelled, F.count("_label"), F.min("_label"), F.avg("_label"), F.max("_label")
    )
    if min_label == max_label:
        constant = uninformed if min_label is None else min_label
        return materialized.select(*df.columns, F.lit(constant).alias("prediction"))

    features_df = _with_features(
        materialized, features, F.col("_label") - mean_label, l2_penalty
    )
    estimator = GeneralizedLinearRegression(
        family=family, labelCol="_label", regParam=l2_penalty / label_cnt, tol=0.01
    )
    model = estimator.fit(features_df.filter(F.isnotnull("_label")))
    return model.transform(features_df).select(*df.columns, "prediction")


def _with_features(
    df: DataFrame, features: Sequence[str], residual: Column, smoothing: float
) -> DataFrame:
    """Add the ``features`` vector. ``residual`` is a training row's label minus the mean label."""
    string_cols = [
        name for name, dtype in df.dtypes if name in features and dtype == "string"
    ]
    # Hash the values so that null is treated as a regular category.
    df = df.withColumns({f"_{name}": F.xxhash64(name) for name in string_cols})

    def build_encoding_lookup(key: str) -> Lookup:
        stats = df.groupBy(key).agg(F.zeroifnull(F.sum(residual)), F.count(residual))
        return Lookup.prepare(stats.toDF(key, "_sum", "_count"), df, [key])

    values = [
        F.zeroifnull(F.col(name).cast("double"))
        for name in features
        if name not in string_cols
    ]
    keys = [f"_{name}" for name in string_cols]
    joined = df
    lookups = run_together(
        df.sparkSession, [partial(build_encoding_lookup, key) for key in keys]
    )
    for key, lookup in zip(keys, lookups, strict=True):
        joined = lookup.join(joined, key, "inner", prefix=key)
        # Use leave-one-out encoding to prevent target leakage through rare categories.
        other_cnt = F.col(f"{key}_count") - residual.isNotNull().cast("int")
        values.append(
            (F.col(f"{key}_sum") - F.zeroifnull(residual)) / (other_cnt + smoothing)
        )
    return joined.withColumn("features", array_to_vector(F.array(*values)))
