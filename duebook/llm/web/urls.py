"""URL filtering with explicit allow/block rules, falling back to boosted trees on lexical URL features."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.cluster.skew import join_lookup
from duebook.cluster.workspace import materialise
from duebook.llm.common.batches import batched_udf
from duebook.llm.common.frames import (
    ascii_lower,
    balanced_sample,
    text_or_empty,
    unpack_row,
    pack_row,
)
from duebook.llm.web.trees import BoostedTrees, fit_boosted_trees

ALLOW, BLOCK = "allow", "block"

# Words that mark a host as advertising, gambling, pharmacy spam or adult content.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "tracker",
    "xxx",
)

_URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)(?:[?]([^#]*))?"
# Prior weight, in URLs, for smoothing each suffix's block rate towards the overall rate.
_SUFFIX_PRIOR = 20


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = F.col("host")
        return ((host == self.host) | host.endswith(f".{self.host}")) & F.col(
            "path"
        ).startswith(self.path)


@dataclass(frozen=True)
class UrlModel:
    """A boosted-tree URL classifier and the host suffix statistics it uses as features."""

    trees: BoostedTrees
    # One row per ``suffix``, with its labelled (``suffix_urls``) and blocked (``suffix_blocked``) URL counts.
    suffixes: DataFrame
    blocked_share: float


def _extract_url_parts(url: Column) -> dict[str, Column]:
    """Extract the host (with any port or user), path, query and suffix after the first ``://``; all empty without one."""
    host = ascii_lower(F.regexp_extract(url, _URL_PARTS_PATTERN, 1))
    path = F.regexp_extract(url, _URL_PARTS_PATTERN, 2)
    query = F.regexp_extract(url, _URL_PARTS_PATTERN, 3)
    return {
        "host": host,
        "path": path,
        "query": query,
        "suffix": F.substring_index(host, ".", -1),
    }


def _parse_urls(df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    return df.select(text_or_empty("url").alias("url"), *extra_columns).withColumns(
        _extract_url_parts(F.col("url"))
    )


def _count_matches(column: str, pattern: str) -> Column:
    return F.regexp_count(column, F.lit(pattern))


def _match_ratio(column: str, pattern: str) -> Column:
    return _count_matches(column, pattern) / F.greatest(F.length(column), F.lit(1))


def _entropy(column: str) -> Column:
    """Return the Shannon entropy of a string column, in bits per character."""
    length = F.greatest(F.length(column), F.lit(1))
    char_probs = F.transform(
        F.array_distinct(F.split(column, "")),
        lambda char: 1 - F.length(F.replace(column, char)) / length,
    )
    return F.aggregate(
        char_probs,
        F.lit(0.0),
        lambda acc, p: acc - F.coalesce(p * F.log2(p), F.lit(0.0)),
    )


def _with_features(
    parsed_df: DataFrame, suffix_stats_df: DataFrame, blocked_share: float
) -> DataFrame:
    url_count = F.coalesce("suffix_urls", F.lit(0))
    blocked_count = F.coalesce("suffix_blocked", F.lit(0))
    features = [
        *[F.length(part) for part in ("url", "host", "path", "query", "suffix")],
        _count_matches("host", "[.]"),
        _count_matches("host", "-"),
        _count_matches("path", "[^/]+"),
        _count_matches("query", "[^&;]+"),
        _count_matches("url", "[%@~_]"),
        _match_ratio("url", "[0-9]"),
        _match_ratio("host", "[0-9]"),
        _match_ratio("host", "[aeiou]"),
        _entropy("url"),
        _entropy("host"),
        F.length(F.regexp_extract("path", "[.]([^./]*)$", 1)),
        F.log1p(url_count),
        (blocked_count + _SUFFIX_PRIOR * blocked_share) / (url_count + _SUFFIX_PRIOR),
    ]
    return join_lookup(parsed_df, suffix_stats_df, ["suffix"], "left").withColumn(
        "features", F.array(*features)
    )


def label_by_host_words(
    urls_df: DataFrame, words: Sequence[str] = BLOCKED_HOST_WORDS
) -> DataFrame:
    """Label a URL ``blocked`` if its host contains one of ``words``. Use these weak labels until reviewed ones exist."""
    pattern = f"(?<![a-z])({'|'.join(map(re.escape, words))})(?![a-z])"
    return urls_df.select(
        "url", _extract_url_parts(F.col("url"))["host"].rlike(pattern).alias("blocked")
    )


def train_url_model(
    labelled_df: DataFrame,
    max_urls: int = 10_000,
    num_rounds: int = 30,
    max_depth: int = 4,
) -> UrlModel:
    """Train a URL classifier on ``url`` and ``blocked``, skipping rows where either is null.

    Suffix statistics use all remaining rows. The trees are fitted on at most ``max_urls`` distinct rows,
    class-balanced as far as the data allows. With empty input, the model blocks nothing.
    """
    valid_df = labelled_df.select("url", F.col("blocked").cast("boolean")).dropna()
    counts_df = (
        _parse_urls(valid_df, "blocked")
        .groupBy("suffix")
        .agg(
            F.count("*").alias("suffix_urls"),
            F.count_if("blocked").alias("suffix_blocked"),
        )
    )
    suffix_stats_df = materialise(counts_df, "suffixes")
    (blocked_share,) = suffix_stats_df.selectExpr(
        "coalesce(sum(suffix_blocked) / sum(suffix_urls), 0)"
    ).first()

    sample_df = _parse_urls(balanced_sample(valid_df, "blocked", max_urls), "blocked")
    table = (
        _with_features(sample_df, suffix_stats_df, blocked_share)
        .select("url", "features", "blocked")
        .toArrow()
    )
    sorted_table = table.sort_by([("url", "ascending"), ("blocked", "ascending")])
    features = _to_feature_matrix(sorted_table["features"].combine_chunks())
    labels = sorted_table["blocked"].to_numpy()
    return UrlModel(
        fit_boosted_trees(features, labels, num_rounds, max_depth),
        suffix_stats_df,
        blocked_share,
    )


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(max(len(features), 1), -1)


def filter_urls(
    pages_df: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the matching ``rule``, the model's ``block_score`` and a ``verdict``.

    The longest matching rule takes precedence, with ties going to the first. If none matches, ``rule`` is null and the
    URL is blocked if its score exceeds ``threshold``. A null URL is treated as empty. Rules are inlined into the query
    plan, so keep them to a few hundred; use a large blocklist as training labels for the model instead.
    """
    matches = [
        F.when(
            rule.fits(),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    best_match = F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
    trees = model.trees
    score_udf = batched_udf(
        pages_df.sparkSession,
        lambda features: pa.array(trees.probability(_to_feature_matrix(features))),
        "double",
    )

    features_df = _with_features(
        _parse_urls(pages_df, pack_row()), model.suffixes, model.blocked_share
    )
    scored_df = features_df.withColumns(
        {"winner": best_match, "block_score": score_udf("features")}
    )
    model_verdict = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    classified_df = scored_df.withColumns(
        {
            "rule": F.col("winner.name"),
            "verdict": F.coalesce("winner.verdict", model_verdict),
        }
    )
    return unpack_row(classified_df, "host", "path", "rule", "verdict", "block_score")
