"""Shared training utilities: a time-based split and linear models fitted on aggregated trips."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.classification import Classifier
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemill.operators.lineage import checkpoint_and_aggregate
from ridemill.sources.literals import array_literal

GROUPS_PER_TASK = 250_000

# Labels are summed as integer multiples of this unit, so their means are independent of row order.
MEAN_UNIT = 2.0**-16


@dataclass(frozen=True)
class TimeSplit:
    """Training and holdout trips, split at `first_held_out_day` (days since the Unix epoch)."""

    training: DataFrame
    held_out: DataFrame
    first_held_out_day: int


def hold_out_latest(fact_df: DataFrame, days: int) -> TimeSplit:
    """Hold out the `days` calendar days that end on the latest pickup date."""
    latest_day = fact_df.agg(F.unix_date(F.max("pickup_date"))).first()[0] or 0
    cutoff_day = latest_day - days + 1
    is_training = F.col("pickup_date") < F.date_from_unix_date(F.lit(cutoff_day))
    return TimeSplit(
        fact_df.filter(is_training), fact_df.filter(~is_training), cutoff_day
    )


def log_scale(col_name: str) -> Column:
    """Apply log(1 + x) to a measure to reduce skew. Negative values are clipped to zero."""
    value = F.col(col_name).cast("double")
    return F.log1p(F.when(value < 0, 0.0).otherwise(value))


@dataclass(frozen=True)
class Features:
    """A model's categorical (one-hot encoded) and numeric feature expressions."""

    categories: Mapping[str, Column]
    numbers: Mapping[str, Column]

    def columns(self) -> list[Column]:
        """Return every feature expression, aliased to its name."""
        return [
            expr.alias(name)
            for name, expr in {**self.categories, **self.numbers}.items()
        ]

    def precomputed(self) -> "Features":
        """Return the same features as references to columns that are already computed."""
        feature_groups = self.categories, self.numbers
        return Features(
            *({name: F.col(name) for name in group} for group in feature_groups)
        )


@dataclass(frozen=True)
class LinearModel:
    """An intercept, a coefficient per category in `levels`, and a slope per numeric feature."""

    levels: Sequence[StringIndexerModel]
    intercept: float
    effects: Mapping[str, np.ndarray]
    slopes: Mapping[str, float]

    def add_score(
        self, trips: DataFrame, features: Features, output_col: str
    ) -> DataFrame:
        """Add each trip's linear predictor as `output_col`. Unseen categories contribute zero."""
        categorical_terms = [
            F.coalesce(
                F.get(array_literal(coefficients), F.col(index_col).cast("int")),
                F.lit(0.0),
            )
            for index_col, coefficients in self.effects.items()
        ]
        numeric_terms = [
            expr * self.slopes[name] for name, expr in features.numbers.items()
        ]
        score = sum([*categorical_terms, *numeric_terms], F.lit(self.intercept))
        return _with_levels(trips, features, self.levels).select(
            *trips.columns, score.alias(output_col)
        )


def _level_name(value: Column) -> Column:
    """Convert a categorical value to a non-empty string, as MLlib requires."""
    return F.concat(F.lit("="), value.cast("string"))


def _with_levels(
    df: DataFrame, features: Features, indexers: Sequence[StringIndexerModel]
) -> DataFrame:
    for expr, indexer in zip(features.categories.values(), indexers):
        df = indexer.transform(df.withColumn(indexer.getInputCol(), _level_name(expr)))
    return df


def fit_linear_model(
    estimator: Estimator, df: DataFrame, features: Features, label: Column
) -> LinearModel | None:
    """Fit a linear MLlib estimator on trips or aggregated `trips` counts; return None if empty.

    Trips with identical features are aggregated into examples weighted by trip count: one per class
    for a classifier, or one with the mean label for least squares. Both have the same optimum as
    fitting on individual trips. Every observed category gets its own coefficient.
    """
    weight = F.col("trips") if "trips" in df.columns else F.lit(1)
    group_keys = features.columns()
    aggregates = [F.sum(weight).alias("weight")]
    if isinstance(estimator, Classifier):
        group_keys.append(label.alias("label"))
    else:
        label_sum = F.sum(F.rint(label / MEAN_UNIT).cast("long") * weight)
        aggregates.append((label_sum * MEAN_UNIT / F.sum(weight)).alias("label"))
    category_cols = list(features.categories)
    level_aggs = (
        F.sort_array(F.collect_set(_level_name(F.col(name)))) for name in category_cols
    )
    grouped_df = df.groupBy(*group_keys).agg(*aggregates)
    train_df, (row_count, *levels) = checkpoint_and_aggregate(
        grouped_df, F.count("*"), *level_aggs
    )
    if not row_count:
        return None

    index_cols, onehot_cols = (
        [f"{name}_{suffix}" for name in category_cols] for suffix in ("level", "flags")
    )
    indexers = [
        StringIndexerModel.from_labels(
            list(labels), f"{index_col}_name", index_col, "keep"
        )
        for labels, index_col in zip(levels, index_cols)
    ]
    train_df = train_df.repartition(
        math.ceil(row_count / GROUPS_PER_TASK), *train_df.columns
    )
    sorted_df = train_df.sortWithinPartitions(*train_df.columns)
    indexed_df = _with_levels(sorted_df, features.precomputed(), indexers)
    # The encoder drops the last index, which is reserved for unseen categories.
    encoder = OneHotEncoder(inputCols=index_cols, outputCols=onehot_cols).fit(
        indexed_df
    )
    assembler = VectorAssembler(
        inputCols=[*onehot_cols, *features.numbers], outputCol="features"
    )
    assembled_df = assembler.transform(encoder.transform(indexed_df))
    model = estimator.fit(assembled_df, {estimator.weightCol: "weight"})

    *effects, slopes = np.split(
        model.coefficients.toArray(), np.cumsum(list(map(len, levels)))
    )
    slopes = dict(zip(features.numbers, slopes.tolist()))
    return LinearModel(
        indexers, model.intercept, dict(zip(index_cols, effects)), slopes
    )
