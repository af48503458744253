"""Logistic regression, fitted by MLlib and applied as a plain column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.frequent import HotKeys
from orderlake.operators.joins import lookup_join
from orderlake.sources.scratch import materialize

# Ridge penalty strength as an equivalent row count. It only matters for small samples.
PRIOR_ROWS = 5
COEFFICIENT_DECIMALS = 5
# Smooth each categorical level's rate by adding this many pseudo-observations at the global rate.
LEVEL_PRIOR_ROWS = 20


def fit_probability(
    training_df: DataFrame, label: Column, features: Sequence[Column]
) -> Column:
    """Fit a logistic regression and return the probability of `label` as a column expression.

    Null `features` are treated as 0. Rows with the same label and features become one weighted
    row, so quantized features make the iterations far cheaper than the scan of `training_df`.
    """
    feature_columns = {
        f"x{index}": _to_double_or_zero(feature)
        for index, feature in enumerate(features)
    }
    examples = training_df.withColumns({"label": label.cast("int"), **feature_columns})
    weighted_examples = materialize(examples.groupBy("label", *feature_columns).count())
    class_counts = dict(weighted_examples.groupBy("label").sum("count").collect())
    row_count = sum(class_counts.values())
    if len(class_counts) < 2:
        return F.lit((class_counts.get(1, 0) + 1) / (row_count + 2))
    estimator = LogisticRegression(
        weightCol="count", regParam=PRIOR_ROWS / row_count, maxIter=50
    )
    model = estimator.fit(
        weighted_examples.withColumn(
            "features", array_to_vector(F.array(*feature_columns))
        )
    )
    log_odds = F.lit(round(model.intercept, COEFFICIENT_DECIMALS))
    weights = model.coefficients.toArray().tolist()
    for weight, value in zip(weights, feature_columns.values(), strict=True):
        log_odds += round(weight, COEFFICIENT_DECIMALS) * value
    return 1 / (1 + F.exp(-log_odds))


def with_target_encoding(
    df: DataFrame, label: Column, *columns: str, spread: str
) -> DataFrame:
    """Target-encode columns of a materialized `df` as `<column>_odds`, the smoothed label log odds.

    Null labels are excluded from the estimates. Every level is encoded, including null, regardless
    of cardinality; levels with no labels get the global log odds. `spread` names a row id column.
    """
    counts = F.count_if(label).alias("positives"), F.count(label).alias("labelled")
    positive_count, labeled_count = df.agg(*counts).first()
    prior = LEVEL_PRIOR_ROWS * (positive_count + 1) / (labeled_count + 2)
    rate = (F.col("positives") + prior) / (F.col("labelled") + LEVEL_PRIOR_ROWS)
    log_odds = F.round(F.log(rate / (1 - rate)), 2)
    join_keys = {f"{column}_level": F.struct(column) for column in columns}
    encoded_df = keyed_df = df.withColumns(join_keys)
    hot_keys = HotKeys(keyed_df, *join_keys)
    for column, key in zip(columns, join_keys, strict=True):
        encodings = (
            keyed_df.groupBy(key)
            .agg(*counts)
            .select(key, log_odds.alias(f"{column}_odds"))
        )
        encoded_df = lookup_join(
            encoded_df, materialize(encodings), key, spread=spread, hot=hot_keys
        )
    return encoded_df.drop(*join_keys)


def quantize_log1p(value: Column | str, steps: int) -> Column:
    """Round log1p(value) to the nearest multiple of 1 / `steps`. Nulls and negatives map to 0."""
    return F.rint(F.log1p(F.greatest(value, F.lit(0))) * steps) / steps


def _to_double_or_zero(feature: Column) -> Column:
    return F.coalesce(feature.cast("double"), F.lit(0.0))
