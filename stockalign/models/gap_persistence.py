"""Predict which gaps will persist to the next night, to distinguish real losses from timing differences."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    lag,
    lead,
    least,
    lit,
    log10,
    row_number,
)

from stockalign.operators.compare import (
    ERP_ONLY,
    SHORTAGE,
    SURPLUS,
    WMS_ONLY,
    filter_discrepancies,
)
from stockalign.operators.nightly import with_night_index, with_streak_id
from stockalign.operators.relational import create_literal_df, alias_columns, union_all
from stockalign.schemas import STOCK_KEY
from stockalign.scratch import checkpoint_eagerly

_GAP_STATUSES = (SURPLUS, SHORTAGE, ERP_ONLY, WMS_ONLY)


@dataclass(frozen=True)
class FeatureResolution:
    """Feature binning settings. Low-cardinality features let the examples aggregate to a small table of counts.

    Attributes:
        oldest_age: cap on a gap's age, in nights.
        size_steps: number of gap size bins per order of magnitude.
    """

    oldest_age: int = 5
    size_steps: int = 1


def build_gap_examples(
    comparisons: DataFrame, nights: Sequence[date], resolution: FeatureResolution
) -> DataFrame:
    """Return one row per gap and ``night``, with features (``traits``) and whether it ``persisted`` to the next night.

    Features use only data up to and including that night.
    """
    gaps = with_streak_id(
        with_night_index(filter_discrepancies(comparisons), nights), STOCK_KEY
    )
    streak_window = Window.partitionBy(*STOCK_KEY, "streak").orderBy("night")
    streak_cols = alias_columns(
        age=row_number().over(streak_window),
        is_unchanged=lag("gap").over(streak_window).eqNullSafe(col("gap")),
        persisted=lead("night").over(streak_window).isNotNull(),
    )
    features = array(
        *(feature.cast("double") for feature in _build_features(resolution))
    )
    return gaps.select("*", *streak_cols).select(
        "night", *STOCK_KEY, "gap", "persisted", features.alias("traits")
    )


def _build_features(resolution: FeatureResolution) -> list[Column]:
    # The first archived night has no history to show whether a gap is new.
    is_new = (col("age") == 1) & (col("night") > 0)
    status_flags = [col("status") == status for status in _GAP_STATUSES]
    return [
        *status_flags,
        *(flag & is_new for flag in status_flags),
        least("age", lit(resolution.oldest_age)),
        col("is_unchanged"),
        floor(log10(1 + F.abs("gap")) * resolution.size_steps),
        col("lot").isNull(),
    ]


def train(examples: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on labelled examples and save it to ``model_path``, which must not exist."""
    counts = examples.groupBy("traits", "persisted").agg(count("*").alias("weight"))
    # Add one all-zero example per class so the fit is defined when the data is empty or has a single class.
    zero_features = [0.0] * len(_build_features(FeatureResolution()))
    prior = create_literal_df(
        examples.sparkSession,
        counts.columns,
        [(zero_features, True, 1), (zero_features, False, 1)],
    )
    training = union_all([counts, prior]).select(
        "weight",
        *alias_columns(
            features=array_to_vector(col("traits")),
            label=col("persisted").cast("double"),
        ),
    )
    regression = LogisticRegression(weightCol="weight", regParam=0.005, tol=1e-4)
    regression.fit(checkpoint_eagerly(training)).save(model_path)


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Add the ``probability`` that each gap persists, as predicted by the saved model."""
    model = LogisticRegressionModel.load(model_path)
    scored = model.transform(
        examples.withColumn("features", array_to_vector(col("traits")))
    )
    return scored.select(
        *examples.columns, vector_to_array(col("probability"))[1].alias("probability")
    )


def backtest(
    comparisons: DataFrame,
    nights: Sequence[date],
    model_path: str,
    resolution: FeatureResolution = FeatureResolution(),
) -> DataFrame:
    """Score the latest labelled night with a model trained on all earlier nights."""
    examples = checkpoint_eagerly(build_gap_examples(comparisons, nights, resolution))
    night = col("night")
    holdout_night = len(nights) - 2
    train(examples.filter(night < holdout_night), model_path)
    scored = score(examples.filter((night == holdout_night) & (night > 0)), model_path)
    return scored.select(*STOCK_KEY, "gap", "persisted", "probability")


def forecast(
    comparisons: DataFrame,
    nights: Sequence[date],
    model_path: str,
    resolution: FeatureResolution = FeatureResolution(),
) -> DataFrame:
    """Score the latest night, which has no labels yet, with a model trained on all earlier nights."""
    examples = checkpoint_eagerly(build_gap_examples(comparisons, nights, resolution))
    is_latest = col("night") == len(nights) - 1
    train(examples.filter(~is_latest), model_path)
    return score(examples.filter(is_latest), model_path).select(
        *STOCK_KEY, "gap", "probability"
    )
