"""Unsupervised record linkage of ERP-only and warehouse-only keys that refer to the same goods.

Implements the model of Fellegi and Sunter (1969). Each field of a pair has an agreement level, whose
weight compares its probability in true matches (m) with its probability by chance (u). The
u-probabilities come from value frequencies for each ERP key, so agreement on a catch-all SKU carries
little weight. The m-probabilities are estimated by expectation maximization (EM).
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    count_if,
    exp,
    floor,
    get,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    log,
    max_by,
    struct,
    transform,
    when,
    xxhash64,
)

from stockalign.functions.labels import first_match
from stockalign.functions.quantities import total
from stockalign.functions.text import skeleton
from stockalign.operators.compare import ERP_ONLY, WMS_ONLY
from stockalign.operators.near_matches import find_adjacent_pairs, find_one_edit_pairs
from stockalign.operators.relational import join_on, alias_columns, anti_join, union_all
from stockalign.schemas import STOCK_KEY
from stockalign.scratch import (
    checkpoint_eagerly,
    materialize,
    materialize_and_check_any,
)
from stockalign.session import run_concurrently

logger = logging.getLogger(__name__)

_FIELDS = (*STOCK_KEY, "qty")
_LEVELS = _EQUAL, _NEAR, _ONE_MISSING, _DIFFERENT = range(4)

# Prior pseudo-counts for each agreement level among true matches.
_LEVEL_PRIORS = (7.0, 1.5, 0.5, 1.0)

# Quantities are a near match if the larger is at most this many times the smaller.
_NEAR_RATIO = 1.3

# Keys that agree only on these fields are distinguished by quantity alone, so the nearest quantities are the candidates.
_BLOCKING_KEYS = (("sku", "category"), ("lot", "category"), ("sku",), ("lot",))


@dataclass(frozen=True)
class LinkModel:
    """Expected true match counts per field and agreement level, among ``erp_keys`` ERP-only keys."""

    level_counts: Mapping[str, Sequence[float]]
    erp_keys: int

    def shares(self, field: str) -> list[float]:
        """Return the field's m-probabilities: the smoothed share of true matches at each agreement level."""
        smoothed = [
            count + prior
            for count, prior in zip(self.level_counts[field], _LEVEL_PRIORS)
        ]
        return [count / sum(smoothed) for count in smoothed]

    def paired_share(self) -> float:
        """Return the estimated share of ERP-only keys that have a true match."""
        return (sum(self.level_counts["sku"]) + 1) / (self.erp_keys + 2)

    def distance(self, other: LinkModel) -> float:
        """Return the largest absolute difference between the two models' probabilities."""
        level_deltas = (
            abs(a - b)
            for field in _FIELDS
            for a, b in zip(self.shares(field), other.shares(field))
        )
        return max(abs(self.paired_share() - other.paired_share()), *level_deltas)

    def log_odds(self, pair: Column | None = None) -> Column:
        """Return the log odds of a true match for the ``pair`` struct, or for the current row if omitted."""
        get_field = col if pair is None else pair.getField
        match_weight = lit(math.log(self.paired_share() / (1 - self.paired_share())))
        for field in _FIELDS:
            match_weight += log(
                get(lit(self.shares(field)), get_field(f"{field}_level"))
            )
        return match_weight - log(get_field("expected_by_chance"))


def link_residuals(
    comparison: DataFrame,
    min_probability: float = 0.5,
    tolerance: float = 0.005,
    max_iterations: int = 100,
) -> DataFrame:
    """Return one row per likely match between an ERP-only and a warehouse-only key, with its ``probability``.

    Matching is greedy and one-to-one: the most likely pairs are matched first, and a key whose best
    candidate is taken falls back to the next. EM stops once no model probability changes by more than
    ``tolerance``, or with a warning after ``max_iterations``.
    """
    qty = (col("qty_erp") + col("qty_wms")).alias("qty")
    keys = materialize(comparison.select(*STOCK_KEY, qty, "status")).withColumn(
        "id", xxhash64(*STOCK_KEY)
    )
    erp_only, wms_only = (
        keys.filter(col("status") == side) for side in (ERP_ONLY, WMS_ONLY)
    )
    near_skus = checkpoint_eagerly(_find_near_codes(erp_only, wms_only, "sku"))
    pairs, erp_with_u = run_concurrently(
        keys.sparkSession,
        lambda: checkpoint_eagerly(
            _generate_candidate_pairs(keys, erp_only, wms_only, near_skus)
        ),
        lambda: _with_u_probabilities(
            erp_only,
            wms_only,
            {"sku": near_skus, "lot": _find_near_codes(erp_only, wms_only, "lot")},
        ),
    )
    candidates = checkpoint_eagerly(_compare_pairs(pairs, erp_with_u, wms_only))
    shortlists = materialize(_shortlist_candidates(candidates))

    model = LinkModel(dict.fromkeys(_FIELDS, [0.0] * len(_LEVELS)), erp_keys=0)
    erp_key_count = erp_only.count()
    for _ in range(max_iterations):
        previous = model
        model = LinkModel(
            _expected_level_counts(_select_best_matches(shortlists, model)),
            erp_key_count,
        )
        if model.distance(previous) <= tolerance:
            break
    else:
        logger.warning(
            "the link model has not settled after %d iterations", max_iterations
        )

    links = _match_one_to_one(
        _score_pairs(candidates, model).filter(col("probability") >= min_probability)
    )
    return links.select(*_output_columns("erp"), *_output_columns("wms"), "probability")


def _output_columns(side: str) -> list[Column]:
    key_cols = [col(f"{side}.{field}").alias(f"{side}_{field}") for field in STOCK_KEY]
    return [*key_cols, col(f"{side}.qty").alias(f"qty_{side}")]


def _find_near_codes(erp_only: DataFrame, wms_only: DataFrame, field: str) -> DataFrame:
    """Pair each ERP value of ``field`` with every warehouse ``near_code`` one edit away and that code's ``count``."""
    left, right = (
        df.groupBy(field).count().withColumn("id", xxhash64(field))
        for df in (erp_only, wms_only)
    )
    return (
        find_one_edit_pairs(left, right, [], field)
        .join(left.select(col("id").alias("left_id"), field), "left_id")
        .join(right.toDF("near_code", "count", "right_id"), "right_id")
        .select(field, "near_code", "count")
    )


def _generate_candidate_pairs(
    keys: DataFrame, erp_only: DataFrame, wms_only: DataFrame, near_skus: DataFrame
) -> DataFrame:
    """Return candidate id pairs, using blocking to keep only a few per key regardless of SKU or lot size.

    Within a SKU, all pairs whose lots are equal, one edit apart or null on one side are included,
    regardless of quantity. An ERP key with a null lot is also blocked on category, because the number
    of ERP categories is unbounded, unlike the warehouse's. Nearest neighbours by quantity are added too.
    A warehouse key whose SKU is missing from the ERP is also considered under each ERP SKU one edit away.
    """
    unknown_sku_keys = anti_join(
        wms_only, keys.filter(col("status") != WMS_ONLY), ["sku"]
    )
    remapped = unknown_sku_keys.withColumnRenamed("sku", "near_code").join(
        near_skus, "near_code"
    )
    wms_candidates = checkpoint_eagerly(
        union_all(df.select("id", *_FIELDS) for df in (wms_only, remapped))
    )
    is_lot_null = col("lot").isNull()
    pair_dfs = [
        _find_exact_pairs(erp_only, wms_candidates, ["sku", "lot"]),
        _find_exact_pairs(erp_only, wms_candidates.filter(is_lot_null), ["sku"]),
        _find_exact_pairs(
            erp_only.filter(is_lot_null), wms_candidates, ["sku", "category"]
        ),
        find_one_edit_pairs(erp_only, wms_candidates, ["sku"], "lot"),
        find_adjacent_pairs(erp_only, wms_candidates, _BLOCKING_KEYS, "qty"),
    ]
    return union_all(pair_dfs).distinct()


def _find_exact_pairs(
    erp_only: DataFrame, wms_candidates: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    left = erp_only.select(col("id").alias("left_id"), *join_keys)
    right = wms_candidates.select(col("id").alias("right_id"), *join_keys)
    return join_on(left, right, join_keys).select("left_id", "right_id")


def _with_u_probabilities(
    erp_only: DataFrame, wms_only: DataFrame, near_codes: Mapping[str, DataFrame]
) -> DataFrame:
    """Add per-field u-probabilities to each ERP key: the share of non-matching warehouse keys at each level."""
    size_class = floor(log(_NEAR_RATIO**2, F.abs("qty")))
    erp_only, wms_only = (
        df.withColumn("size_class", size_class) for df in (erp_only, wms_only)
    )
    frequencies = {
        f"{field}_equal": wms_only.groupBy(field).count() for field in _FIELDS
    }
    frequencies |= {
        f"{field}_near": df.groupBy(field).sum("count")
        for field, df in near_codes.items()
    }
    frequencies["qty_near"] = wms_only.groupBy("size_class").count()
    for name, counts in frequencies.items():
        join_key = counts.columns[0]
        erp_only = join_on(erp_only, counts.toDF(join_key, name), [join_key], "left")
    erp_with_counts = checkpoint_eagerly(erp_only.fillna(0, list(frequencies)))

    # Counts include the true match, so apply absolute discounting (Ney, Essen and Kneser, 1994).
    # The more often a count is exactly one, the larger the discount.
    n1, n2 = (
        {name: count_if(col(name) == count) for name in frequencies} for count in (1, 2)
    )
    discounts = erp_with_counts.agg(
        *(n1[name] / (n1[name] + 2 * n2[name] + 1) for name in frequencies)
    ).first()
    wms_key_count, null_lot_count = wms_only.agg(
        F.count("*") + 1, count_if(col("lot").isNull()) + 1
    ).first()
    shares = {
        name: (greatest(name, lit(1)) - discount) / wms_key_count
        for name, discount in zip(frequencies, discounts)
    }

    def build_u_probabilities(field: str) -> Column:
        unequal = 1 - shares[f"{field}_equal"]
        one_missing = when(col(field).isNull(), unequal).otherwise(
            null_lot_count / wms_key_count
        )
        return array(
            shares[f"{field}_equal"],
            shares.get(f"{field}_near", unequal),
            one_missing,
            unequal,
        )

    u_cols = [
        build_u_probabilities(field).alias(f"{field}_chances") for field in _FIELDS
    ]
    return erp_with_counts.select(
        "id", *_FIELDS, *u_cols, lit(wms_key_count).alias("wms_keys")
    )


def _compare_pairs(
    pairs: DataFrame, erp_with_u: DataFrame, wms_only: DataFrame
) -> DataFrame:
    """Add both keys, per-field agreement levels and the expected number of chance matches to each pair."""
    left = erp_with_u.select(
        "*", *alias_columns(left_id=col("id"), erp=struct(*_FIELDS))
    )
    right = wms_only.select(alias_columns(right_id=col("id"), wms=struct(*_FIELDS)))
    levels = {f"{field}_level": _agreement_level(field) for field in _FIELDS}
    u_probabilities = [get(f"{field}_chances", f"{field}_level") for field in _FIELDS]
    expected = math.prod(u_probabilities, start=col("wms_keys")).alias(
        "expected_by_chance"
    )
    # Join the ERP side last so its u-probability arrays are not shuffled again with the pairs.
    compared = pairs.join(right, "right_id").join(left, "left_id").withColumns(levels)
    return compared.select("left_id", "right_id", "erp", "wms", *levels, expected)


def _agreement_level(field: str) -> Column:
    erp = col(f"erp.{field}")
    wms = col(f"wms.{field}")
    cases = [(erp.eqNullSafe(wms), _EQUAL), (erp.isNull() | wms.isNull(), _ONE_MISSING)]
    if field == "qty":
        cases.append((greatest(erp, wms) <= least(erp, wms) * _NEAR_RATIO, _NEAR))
    elif field != "category":
        cases.append(
            (levenshtein(skeleton(erp), skeleton(wms), threshold=1) >= 0, _NEAR)
        )
    return first_match(cases, _DIFFERENT)


def _score_pairs(candidates: DataFrame, model: LinkModel) -> DataFrame:
    """Score the pairs, placing the ranking columns first. A hash tiebreaker keeps preference chains short."""
    pairs = candidates.select(
        *alias_columns(
            log_odds=model.log_odds(), lottery=xxhash64("left_id", "right_id")
        ),
        "*",
    )
    return _with_probability(pairs)


def _with_probability(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("probability", 1 / (1 + exp(-col("log_odds"))))


def _best_pair_per_key(pairs: DataFrame, key_col: str) -> DataFrame:
    return (
        pairs.groupBy(key_col)
        .agg(F.max(struct(*pairs.columns)).alias("best"))
        .select("best.*")
    )


def _shortlist_candidates(candidates: DataFrame) -> DataFrame:
    """Collect into ``choices`` each ERP key's candidates that could rank first, dropping the key fields.

    A key's candidates with the same agreement levels tie under every model, and the hash tiebreaker
    always picks the same one. Each key therefore needs at most one candidate per combination of levels.
    """
    levels = [f"{field}_level" for field in _FIELDS]
    tiebreak_winner = max_by("right_id", xxhash64("left_id", "right_id")).alias(
        "right_id"
    )
    deduplicated = (
        candidates.repartition("left_id")
        .groupBy("left_id", *levels, "expected_by_chance")
        .agg(tiebreak_winner)
    )
    candidate = struct("right_id", *levels, "expected_by_chance")
    return deduplicated.groupBy("left_id").agg(collect_list(candidate).alias("choices"))


def _select_best_matches(shortlists: DataFrame, model: LinkModel) -> DataFrame:
    """Select the best candidate per ERP key, then keep the best of those pairs per warehouse key."""

    def build_ranking_struct(pair: Column) -> Column:
        ranking_cols = alias_columns(
            log_odds=model.log_odds(pair), lottery=xxhash64("left_id", pair["right_id"])
        )
        passthrough_fields = ["right_id", *(f"{field}_level" for field in _FIELDS)]
        return struct(
            *ranking_cols, *(pair[name].alias(name) for name in passthrough_fields)
        )

    best_per_erp_key = shortlists.select(
        inline(array(array_max(transform("choices", build_ranking_struct))))
    )
    return _with_probability(_best_pair_per_key(best_per_erp_key, "right_id"))


def _match_one_to_one(pairs: DataFrame) -> DataFrame:
    """Accept mutual best matches, drop other pairs that share their keys, and repeat until no pairs remain."""
    pairs = materialize(pairs)
    pairs_remain = True
    matches = []
    while pairs_remain:
        best_per_wms_key = _best_pair_per_key(pairs, "right_id")
        matches.append(
            materialize(
                _best_pair_per_key(pairs, "left_id").join(
                    best_per_wms_key, ["left_id", "right_id"], "left_semi"
                )
            )
        )
        unmatched = pairs.join(matches[-1], "left_id", "left_anti").join(
            matches[-1], "right_id", "left_anti"
        )
        pairs, pairs_remain = materialize_and_check_any(
            unmatched.select(*pairs.columns)
        )
    return union_all(matches)


def _expected_level_counts(pairs: DataFrame) -> dict[str, list[float]]:
    counts = [
        array(
            *(total("probability", col(f"{field}_level") == level) for level in _LEVELS)
        ).alias(field)
        for field in _FIELDS
    ]
    return pairs.agg(*counts).first().asDict()
