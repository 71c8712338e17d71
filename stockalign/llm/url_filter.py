"""URL filtering: apply site rules first, then association rules mined from labelled URLs.

Uses only built-in functions and Spark's FP-growth, so no rows are serialized to Python workers.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    create_map,
    element_at,
    explode,
    forall,
    greatest,
    lit,
    lower,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    translate,
    when,
)

from stockalign.llm.columns import unique_column_name, text_or_empty, expand_struct
from stockalign.operators.relational import join_on, alias_columns, union_all
from stockalign.scratch import (
    materialize,
    materialize_with_metric,
    materialize_and_check_any,
)

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate spam, advertising, gambling and adult sites.
SUSPECT_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_HOST_AND_PATH = r"://([^/?#]*+)([^?#]*+)"
_QUERY_AND_FRAGMENT = r"://[^?#]*+([^#]*+)((?s:.*+))"
_MAX_BROADCAST_BYTES = 32 << 20


class SiteRule(NamedTuple):
    """Allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds for association rule mining.

    FP-growth enumerates every subset of a frequent itemset, so it only runs on URLs with at most
    ``basket_size`` frequent tokens. Itemsets from longer URLs are extended one token at a time, while
    another token can still change their confidence. ``basket_size`` does not affect the resulting rules.
    """

    min_support: float = 0.001
    min_urls: int = 2
    min_confidence: float = 0.9
    basket_size: int = 10


def seed_labels(
    pages: DataFrame,
    site_rules: Sequence[SiteRule],
    suspect_words: Sequence[str] = SUSPECT_WORDS,
    url_col: str = "url",
) -> DataFrame:
    """Generate a heuristic ``url`` and ``verdict`` training row per page, for use when there are no manual labels.

    Hosts containing a suspect word are blocked. Otherwise the site rules apply, defaulting to allow.
    """
    host, path = _parse_host_and_path(url_col)
    is_suspect = arrays_overlap(
        _extract_words(host), lit(list(suspect_words)).cast("array<string>")
    )
    verdict = coalesce(
        when(is_suspect, BLOCK),
        _match_site_rule(host, path, site_rules)["verdict"],
        lit(ALLOW),
    )
    return pages.select(alias_columns(url=col(url_col), verdict=verdict))


def mine_url_rules(
    labelled_df: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine association rules that predict the ``verdict`` of a ``url`` from its tokens, using all labelled rows.

    Returns ``tokens``, ``verdict``, ``confidence``, ``support``, and the least frequent token as ``key``.
    A rule is pruned if a subset of its tokens is at least as confident. Duplicate rows count separately.
    Rows with no tokens or a verdict other than allow or block are ignored. Empty input yields no rules.
    """
    examples_df = labelled_df.select(_tokenize_url("url").alias("tokens"), "verdict")
    examples_df = examples_df.filter(col("verdict").isin(ALLOW, BLOCK))
    # A materialized row id distinguishes duplicate rows, so a frequent URL does not cause key skew.
    indexed_df = examples_df.withColumn("example", monotonically_increasing_id())
    examples_df, total_urls = materialize_with_metric(
        indexed_df, count_if(size("tokens") > 0)
    )
    min_urls = max(config.min_urls, config.min_support * total_urls)

    occurrences_df = examples_df.select(
        "example", "verdict", explode("tokens").alias("token")
    )
    frequent_tokens_df = materialize(
        occurrences_df.groupBy("token")
        .agg(count("*").alias("urls"))
        .filter(col("urls") >= min_urls)
    )
    by_example = occurrences_df.join(frequent_tokens_df, "token").groupBy(
        "example", "verdict"
    )
    baskets_df = by_example.agg(sort_array(collect_list("token")).alias("tokens")).drop(
        "example"
    )
    is_long = size("tokens") > config.basket_size
    baskets_df, short_count = materialize_with_metric(baskets_df, count_if(~is_long))
    count_cols = alias_columns(
        urls=count("*"), blocked=count_if(col("verdict") == BLOCK)
    )
    basket_counts_df, has_long_baskets = materialize_and_check_any(
        baskets_df.groupBy("tokens").agg(*count_cols), is_long
    )

    # An itemset absent from all long baskets gets its full support from short ones, so no itemset is missed.
    fp_growth = FPGrowth(
        minSupport=min((min_urls - 1e-6) / max(short_count, 1), 1.0),
        minConfidence=config.min_confidence,
    )
    model = fp_growth.fit(
        baskets_df.filter(~is_long).select(
            array_append("tokens", col("verdict")).alias("items")
        )
    )
    mined_df = model.associationRules.filter(col("consequent")[0].isin(ALLOW, BLOCK))
    itemset_dfs = [
        _count_itemsets(
            mined_df.select(sort_array("antecedent").alias("tokens")),
            frequent_tokens_df,
            basket_counts_df,
        )
    ]
    if has_long_baskets:
        itemset_dfs += _grow_itemsets(
            basket_counts_df.filter(is_long).select("tokens"),
            frequent_tokens_df,
            basket_counts_df,
            min_urls,
        )

    verdict_counts = create_map(
        lit(ALLOW), col("urls") - col("blocked"), lit(BLOCK), col("blocked")
    )
    rules_df = (
        union_all(itemset_dfs)
        .distinct()
        .select("*", explode(verdict_counts).alias("verdict", "agreeing"))
    )
    support_count = col("agreeing")
    metric_cols = alias_columns(
        confidence=support_count / col("urls"),
        support=support_count / max(total_urls, 1),
    )
    rules_df = rules_df.filter(support_count >= min_urls).select(
        "tokens", "verdict", "key", *metric_cols
    )
    return materialize(
        _drop_redundant_rules(
            materialize(rules_df.filter(col("confidence") >= config.min_confidence))
        )
    )


def _count_itemsets(
    itemsets_df: DataFrame, frequent_tokens_df: DataFrame, basket_counts_df: DataFrame
) -> DataFrame:
    """Return each distinct ``tokens`` itemset with its ``key`` and its total (``urls``) and ``blocked`` URL counts."""
    exploded_df = itemsets_df.select("tokens", explode("tokens").alias("token")).join(
        frequent_tokens_df, "token"
    )
    keyed_df = materialize(
        exploded_df.groupBy("tokens").agg(
            min_by("token", struct("urls", "token")).alias("key")
        )
    )
    sum_cols = alias_columns(urls=F.sum("urls"), blocked=F.sum("blocked"))
    return (
        _match_rules(basket_counts_df, keyed_df)
        .groupBy("rule")
        .agg(*sum_cols)
        .select("rule.*", "urls", "blocked")
    )


def _grow_itemsets(
    baskets_df: DataFrame,
    frequent_tokens_df: DataFrame,
    basket_counts_df: DataFrame,
    min_urls: float,
) -> Iterator[DataFrame]:
    """Yield the baskets' frequent itemsets by increasing size (Apriori-style), with support counted over all URLs.

    An itemset is not extended once all its URLs have the same verdict, and is pruned if a subset matches
    the same URLs. In both cases, any superset is redundant because it has an equally confident subset.
    """
    urls, blocked = col("urls"), col("blocked")
    is_frequent = greatest(blocked, urls - blocked) >= min_urls
    is_extendable = blocked.between(1, urls - 1)
    singletons_df = (
        baskets_df.select(explode("tokens").alias("token"))
        .distinct()
        .select(array("token").alias("tokens"))
    )
    level_df, has_extendable = materialize_and_check_any(
        _count_itemsets(singletons_df, frequent_tokens_df, basket_counts_df).filter(
            is_frequent
        ),
        is_extendable,
    )
    yield level_df
    while has_extendable:
        candidates_df = materialize(
            _generate_candidates(level_df.filter(is_extendable), baskets_df)
        )
        counts_df = _count_itemsets(
            candidates_df, frequent_tokens_df, basket_counts_df
        ).join(candidates_df, "tokens")
        pruned_df = counts_df.filter(is_frequent & (urls < col("urls_of_part"))).drop(
            "urls_of_part"
        )
        level_df, has_extendable = materialize_and_check_any(pruned_df, is_extendable)
        yield level_df


def _generate_candidates(level_df: DataFrame, baskets_df: DataFrame) -> DataFrame:
    """Return the baskets' (k+1)-itemsets whose k-subsets are all in ``level_df``, with the minimum subset URL count."""
    extension_tokens = F.filter(
        "tokens", lambda token: token > element_at("rule.tokens", -1)
    )
    candidates_df = _match_rules(baskets_df, level_df).select(
        "rule.tokens", explode(extension_tokens).alias("token")
    )
    candidates_df = candidates_df.select(
        array_append("tokens", col("token")).alias("tokens")
    ).distinct()
    subsets_df = candidates_df.withColumn(
        "part",
        explode(transform("tokens", lambda token: array_remove("tokens", token))),
    )
    by_candidate = subsets_df.join(
        level_df.select(col("tokens").alias("part"), "urls"), "part"
    ).groupBy("tokens")
    metric_cols = alias_columns(parts=count("*"), urls_of_part=F.min("urls"))
    return (
        by_candidate.agg(*metric_cols)
        .filter(col("parts") == size("tokens"))
        .drop("parts")
    )


def _drop_redundant_rules(rules_df: DataFrame) -> DataFrame:
    is_more_general = (size("rule.tokens") < size("tokens")) & (
        col("rule.verdict") == col("verdict")
    )
    redundant_df = _match_rules(rules_df.drop("key"), rules_df).filter(
        is_more_general & (col("rule.confidence") >= col("confidence"))
    )
    return rules_df.join(
        redundant_df.select("tokens", "verdict"), ["tokens", "verdict"], "left_anti"
    )


def _match_rules(rows: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Join each row to every ``rule`` whose tokens are a subset of the row's ``tokens``.

    Each rule's least frequent token is the join key. The rule index is broadcast only if its estimated
    size is at most ``_MAX_BROADCAST_BYTES``.
    """
    index_df = rules_df.select("key", struct("*").alias("rule"))
    if (
        index_df.agg(F.sum(octet_length(to_json("rule")))).first()[0] or 0
    ) <= _MAX_BROADCAST_BYTES:
        index_df = broadcast(index_df)
    candidates_df = rows.withColumn("key", explode("tokens")).join(index_df, "key")
    return candidates_df.filter(
        forall("rule.tokens", lambda token: array_contains("tokens", token))
    )


def filter_urls(
    pages: DataFrame,
    mined_rules: DataFrame,
    site_rules: Sequence[SiteRule] = (),
    url_col: str = "url",
) -> DataFrame:
    """Classify each page's URL using the site rules and the rules from ``mine_url_rules``.

    Adds ``host``, parsed after the first ``://`` and ASCII-lowercased; ``path``; ``rule``, the longest
    matching site rule; ``mined_rule`` and ``confidence``, from the highest-confidence matching mined
    rule; and ``verdict``, taken from the site rule, then the mined rule, and defaulting to allow.

    Ties resolve to block. A null URL or one without ``://`` has an empty host and path and is allowed.
    Duplicate rows get identical results. Mined rules are matched once per distinct token set.
    """
    host, path = _parse_host_and_path(url_col)
    tokens_col = unique_column_name(pages, "url_tokens")
    best_rule_col = unique_column_name(pages, "best_rule")
    tokenized_df = pages.withColumn(tokens_col, _tokenize_url(url_col))
    priority = struct(
        "rule.confidence", col("rule.verdict") == BLOCK, "rule.support", "rule.tokens"
    )
    matches_df = _match_rules(
        tokenized_df.select(col(tokens_col).alias("tokens")).distinct(), mined_rules
    )
    best_rules_df = matches_df.groupBy(col("tokens").alias(tokens_col)).agg(
        max_by("rule", priority).alias(best_rule_col)
    )

    site_rule = _match_site_rule(host, path, site_rules)
    mined_rule = col(best_rule_col)
    output_cols = alias_columns(
        host=host,
        path=path,
        rule=site_rule["rule"],
        verdict=coalesce(site_rule["verdict"], mined_rule["verdict"], lit(ALLOW)),
        mined_rule=array_join(mined_rule["tokens"], " "),
        confidence=mined_rule["confidence"],
    )
    return expand_struct(
        join_on(tokenized_df, best_rules_df, [tokens_col], "left"), struct(output_cols)
    ).drop(tokens_col, best_rule_col)


def _parse_host_and_path(url_col: str) -> tuple[Column, Column]:
    host, path = (
        regexp_extract(text_or_empty(url_col), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"\p{L}+|\p{N}+"), 0)


def _tokenize_url(url_col: str) -> Column:
    """Return sorted, distinct letter or digit tokens prefixed by URL component, such as ``host:casino`` and ``query:7``."""

    def tokenize_component(component: Column, prefix: str) -> Column:
        return transform(
            _extract_words(component), lambda word: concat(lit(prefix), word)
        )

    host, path = _parse_host_and_path(url_col)
    query, fragment = (
        regexp_extract(text_or_empty(url_col), _QUERY_AND_FRAGMENT, group)
        for group in (1, 2)
    )
    token_arrays = (
        tokenize_component(host, "host:"),
        tokenize_component(path, "path:"),
        tokenize_component(query, "query:"),
        tokenize_component(fragment, "fragment:"),
    )
    return sort_array(array_distinct(concat(*token_arrays)))


def _match_site_rule(host: Column, path: Column, rules: Sequence[SiteRule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching site rule, or null if none matches."""
    longest_match = lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), rule.verdict == BLOCK, rule),
    ):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a site rule must allow or block: {rule}")
        is_match = concat(lit("."), host).endswith(f".{rule.host}") & path.startswith(
            rule.path
        )
        rule_struct = struct(
            alias_columns(rule=lit(rule.host + rule.path), verdict=lit(rule.verdict))
        )
        longest_match = when(is_match, rule_struct).otherwise(longest_match)
    return longest_match
