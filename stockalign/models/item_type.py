"""Predict missing item types from the depot distribution of items whose type is known."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    ceil,
    col,
    count,
    get,
    least,
    lit,
    nullif,
    pmod,
    when,
    xxhash64,
)

from stockalign.functions.quantities import total
from stockalign.functions.text import NULL_TEXT
from stockalign.operators.relational import create_literal_df, alias_columns, union_all
from stockalign.scratch import checkpoint_eagerly
from stockalign.session import run_concurrently

# Item types used by the withdrawal rules, most common first, and the label for all other types.
RULE_ITEM_TYPES = ("A01", "A06")
OTHER_TYPE = "OTHER"
_CLASSES = [*RULE_ITEM_TYPES, OTHER_TYPE]


def build_item_features(
    erp_lines: DataFrame, depots: Sequence[str], share_bins: int, max_positions: int
) -> DataFrame:
    """Return each item's ``known_type`` and features (``traits``): line share per depot and position count.

    Master rows with several types duplicate all of an item's lines. This does not affect the shares
    or the distinct position count, so the label does not leak into the features.
    """
    item_type = nullif("item_type", lit(NULL_TEXT))
    positions = erp_lines.groupBy("sku_erp", "depot", "category", "lot").agg(
        *alias_columns(
            lines=count("*"), lowest=F.min(item_type), highest=F.max(item_type)
        )
    )
    depot_filters = [
        *(col("depot") == depot for depot in depots),
        ~col("depot").isin(*depots),
    ]
    shares = [
        ceil(total("lines", depot_filter) * share_bins / F.sum("lines"))
        for depot_filter in depot_filters
    ]
    features = array(*shares, least(count("*"), lit(max_positions))).cast(
        "array<double>"
    )
    unique_type = when(F.min("lowest") == F.max("highest"), F.min("lowest"))
    known_type = when(unique_type.isin(*RULE_ITEM_TYPES), unique_type).when(
        unique_type.isNotNull(), OTHER_TYPE
    )
    return positions.groupBy("sku_erp").agg(
        *alias_columns(known_type=known_type, traits=features)
    )


def predict_item_types(
    erp_lines: DataFrame,
    depots: Sequence[str],
    num_folds: int = 3,
    share_bins: int = 10,
    max_positions: int = 6,
) -> DataFrame:
    """Return each item's ``known_type`` (null unless its lines have exactly one) and ``predicted_type``.

    Predictions are out-of-fold: items are assigned to folds by SKU hash, and each fold is scored by a
    decision tree trained on the others. An item's own type therefore never affects its prediction, so
    a prediction that contradicts a known type is a good reason to check the master data.

    Shares are rounded up into ``share_bins`` bins and position counts are capped at ``max_positions``,
    so the items aggregate to a small table of counts on which the trees are trained.
    """
    features = build_item_features(erp_lines, depots, share_bins, max_positions)
    items = checkpoint_eagerly(
        features.withColumn("fold", pmod(xxhash64("sku_erp"), lit(num_folds)))
    )
    counts = checkpoint_eagerly(
        items.dropna(subset="known_type")
        .groupBy("fold", "traits", "known_type")
        .count()
    )
    # Without training data, this near-zero-weight example makes the model predict the most common type.
    fallback_row = (-1, [0.0] * (len(depots) + 2), _CLASSES[0], 0.001)
    examples = union_all(
        [counts, create_literal_df(items.sparkSession, counts.columns, [fallback_row])]
    )
    fold_jobs = [
        partial(_predict_fold, items, examples, fold) for fold in range(num_folds)
    ]
    return union_all(run_concurrently(items.sparkSession, *fold_jobs))


def _predict_fold(items: DataFrame, examples: DataFrame, fold: int) -> DataFrame:
    classes = lit(_CLASSES)
    features = array_to_vector(col("traits")).alias("features")
    class_index = array_position(classes, col("known_type")) - 1
    label = class_index.cast("double").alias(
        "label", metadata={"ml_attr": {"type": "nominal", "vals": _CLASSES}}
    )
    tree = DecisionTreeClassifier(
        weightCol="count", maxDepth=4, minWeightFractionPerNode=0.005, seed=0
    )
    model = tree.fit(
        examples.filter(col("fold") != fold).select(features, label, "count")
    )
    predictions = model.transform(
        items.filter(col("fold") == fold).select("*", features)
    )
    predicted_type = get(classes, col("prediction").cast("int"))
    return predictions.select(
        "sku_erp", "known_type", predicted_type.alias("predicted_type")
    )
