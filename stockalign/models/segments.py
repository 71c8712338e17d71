"""Cluster SKUs by discrepancy profile so that each segment can be remediated separately."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    greatest,
    lit,
    transform,
)

from stockalign.operators.compare import STATUSES
from stockalign.scratch import checkpoint_eagerly

logger = logging.getLogger(__name__)

SHARE_COLUMNS = tuple(status.lower() for status in STATUSES)

_Centres = Mapping[int, Sequence[float]]


def build_sku_profiles(comparison: DataFrame) -> DataFrame:
    """Compute the share of each SKU's keys in each status."""
    shares = [count_if(col("status") == status) / count("*") for status in STATUSES]
    return comparison.groupBy("sku").agg(
        *(share.alias(name) for share, name in zip(shares, SHARE_COLUMNS))
    )


def segment_skus(
    comparison: DataFrame, max_iterations: int = 100, tolerance: float = 0.01
) -> DataFrame:
    """Return each SKU's profile and ``segment``, assigned by k-means with one centre per status.

    Centres are initialized to the mean profile of the SKUs grouped by dominant status. This keeps
    segment numbers stable across runs, and the result is never worse than that initial grouping.
    MLlib's k-means does not accept initial centres, so each iteration is a plain aggregation over
    the distinct profiles. Iteration stops once no centre moves by more than ``tolerance``, or with
    a warning after ``max_iterations``.
    """
    profiles = checkpoint_eagerly(build_sku_profiles(comparison))
    profile_counts = checkpoint_eagerly(profiles.groupBy(*SHARE_COLUMNS).count())
    dominant_status_index = (
        array_position(array(*SHARE_COLUMNS), greatest(*SHARE_COLUMNS)) - 1
    )
    centres = _compute_centres(profile_counts, dominant_status_index)
    for _ in range(max_iterations):
        previous_centres, centres = centres, _compute_centres(
            profile_counts, _nearest_centre(centres)
        )
        if all(
            math.dist(centre, previous_centres[segment]) <= tolerance
            for segment, centre in centres.items()
        ):
            break
    else:
        logger.warning(
            "the segments have not settled after %d iterations", max_iterations
        )
    return profiles.withColumn("segment", _nearest_centre(centres))


def _compute_centres(profile_counts: DataFrame, segment: Column) -> _Centres:
    weighted_mean = array(
        *(F.sum(col(name) * col("count")) / F.sum("count") for name in SHARE_COLUMNS)
    )
    return dict(
        profile_counts.groupBy(segment).agg(weighted_mean).take(len(SHARE_COLUMNS))
    )


def _nearest_centre(centres: _Centres) -> Column:
    def squared_distance(centre: Column) -> Column:
        return sum(
            (col(name) - centre[index]) ** 2 for index, name in enumerate(SHARE_COLUMNS)
        )

    sentinel_centre = [math.inf] * len(SHARE_COLUMNS)
    distances = transform(
        lit(
            [centres.get(index, sentinel_centre) for index in range(len(SHARE_COLUMNS))]
        ),
        squared_distance,
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")
