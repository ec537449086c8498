"""Temperature sampling: weight sources by a power of their size and sample a corpus using those weights.

A source with a fraction ``p`` of all tokens gets a weight proportional to ``p ** exponent``. An exponent of 1 keeps
the original distribution and 0 makes it uniform. Each source is hash-bucketed into small blocks. In every epoch,
its blocks are permuted again and selected in that order until the source's token quota is reached.
Documents are processed only by built-in Spark functions, and no source is sorted or summed in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from duebook.cluster.skew import join_lookup
from duebook.cluster.workspace import materialise
from duebook.llm.common.frames import unpack_row, pack_row

_BISECTION_ITERATIONS = 40
# The cumulative sum over a permutation is split into 2 ** 10 stripes, each of which can run in a separate task.
_STRIPE_BITS = 10


@dataclass(frozen=True)
class MixTarget:
    """Target settings for the mix. ``max_passes`` takes precedence if it conflicts with ``entropy``."""

    # Token budget, as a multiple of the corpus token count.
    budget: float = 0.8
    # Minimum entropy of the weights, as a fraction of the entropy of uniform weights.
    entropy: float = 0.98
    # Maximum number of passes (epochs) over any source.
    max_passes: float = 2.0
    block_documents: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.budget <= self.max_passes:
            raise ValueError(
                "The budget must be positive, and reachable without exceeding max_passes"
            )
        if not 0 <= self.entropy <= 1 or self.block_documents < 1:
            raise ValueError(
                "The entropy must lie between 0 and 1, and a block must hold a document"
            )


@dataclass(frozen=True)
class SourceSizes:
    """Histogram of source sizes, mapping each positive token count to the number of sources of that size."""

    sources: Mapping[int, int]

    def power_sum(self, exponent: float) -> float:
        return math.fsum(count * size**exponent for size, count in self.sources.items())

    def entropy(self, exponent: float) -> float:
        total = self.power_sum(exponent)
        weighted_logs = math.fsum(
            count * size**exponent * math.log(size)
            for size, count in self.sources.items()
        )
        return math.log(total) - exponent * weighted_logs / total

    def most_passes(self, exponent: float, budget: float) -> float:
        """Return the number of passes over the smallest source, which is the maximum across all sources."""
        return (
            budget
            * self.power_sum(1)
            * min(self.sources) ** (exponent - 1)
            / self.power_sum(exponent)
        )

    def exponent_for(self, target: MixTarget) -> float:
        """Return the largest exponent that meets the entropy target, increased if needed to satisfy ``max_passes``."""
        if len(self.sources) < 2:
            return 1.0
        target_entropy = target.entropy * self.entropy(0)
        entropy_bound = _bisect(
            lambda exponent: self.entropy(exponent) >= target_entropy, 0.0, 1.0
        )
        passes_bound = _bisect(
            lambda exponent: self.most_passes(exponent, target.budget)
            <= target.max_passes,
            1.0,
            0.0,
        )
        return max(entropy_bound, passes_bound)


def _bisect(predicate: Callable[[float], bool], feasible: float, limit: float) -> float:
    """Find the value closest to ``limit`` that satisfies ``predicate``, assuming ``feasible`` satisfies it."""
    if predicate(limit):
        return limit
    for _ in range(_BISECTION_ITERATIONS):
        midpoint = (feasible + limit) / 2
        feasible, limit = (
            (midpoint, limit) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible


def word_count() -> Column:
    """Count the words in ``text`` to approximate its token count without a tokenizer."""
    return F.regexp_count("text", F.lit(r"\S+"))


def mix_sources(
    documents: DataFrame, target: MixTarget = MixTarget(), tokens: Column | None = None
) -> DataFrame:
    """Return one row for each time a document is sampled, with the input columns plus:

    - ``n_tokens``: the value of ``tokens``, which defaults to the word count.
    - ``source_weight``: the target fraction of the mix for the document's ``source``.
    - ``epoch``: the zero-based pass over the source in which the document was sampled.
    - ``position``: a sort key from 0 to 1 that interleaves the sources in proportion to their weights.

    Documents are never truncated: one is sampled if its midpoint falls within the quota, so a source deviates from
    its quota by at most half a document. No document repeats until its whole source has been sampled. A null source
    is treated as a regular source. Documents without tokens are excluded. Duplicate rows count as separate documents.
    Sampling depends on ``doc_id`` and the seed, not on partitioning. The documents are shuffled once, by block.
    """
    bucketed_df = _assign_blocks(
        documents, word_count() if tokens is None else tokens, target
    )
    totals_df = bucketed_df.groupBy("source_key", "block").agg(
        F.sum("n_tokens").alias("block_tokens")
    )
    blocks_df = materialise(totals_df.filter("block_tokens > 0"), "blocks")
    schedule_df = _schedule_blocks(
        join_lookup(blocks_df, _compute_quotas(blocks_df, target), ["source_key"]),
        target.seed,
    )

    block_window = Window.partitionBy("source_key", "block", "epoch").orderBy(
        F.xxhash64("draw", "epoch"), "n_tokens"
    )
    midpoint = (
        F.col("tokens_before")
        + _exclusive_cumsum("n_tokens", block_window)
        + F.col("n_tokens") / 2
    )
    positioned_df = bucketed_df.join(schedule_df, ["source_key", "block"]).withColumn(
        "position", midpoint / F.col("quota")
    )
    return unpack_row(
        positioned_df.filter("n_tokens > 0 AND position < 1"),
        "n_tokens",
        "source_weight",
        "epoch",
        "position",
    )


def _exclusive_cumsum(column: str, window: WindowSpec) -> Column:
    return F.coalesce(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def _assign_blocks(
    documents: DataFrame, tokens: Column, target: MixTarget
) -> DataFrame:
    """Assign each document to a ``block`` by hash. The number of blocks scales with the source's document count."""
    keyed_df = documents.select(
        pack_row(),
        F.xxhash64("source").alias("source_key"),
        F.xxhash64(F.lit(target.seed), "doc_id").alias("draw"),
        F.greatest(tokens.cast("bigint"), F.lit(0)).alias("n_tokens"),
    )
    counts_df = keyed_df.groupBy("source_key").agg(
        F.ceil(F.count("*") / target.block_documents).alias("blocks")
    )
    joined_df = join_lookup(keyed_df, materialise(counts_df, "sources"), ["source_key"])
    return joined_df.withColumn("block", F.pmod("draw", "blocks")).drop("blocks")


def _compute_quotas(blocks_df: DataFrame, target: MixTarget) -> DataFrame:
    """Compute each source's token count, sampling weight and token ``quota``."""
    sources_df = materialise(
        blocks_df.groupBy("source_key").agg(
            F.sum("block_tokens").alias("source_tokens")
        ),
        "sources",
    )
    # Safe to collect: distinct sizes sum to at most the total token count, so there are fewer than sqrt(2 * total).
    sizes = SourceSizes(dict(sources_df.groupBy("source_tokens").count().collect()))
    exponent = sizes.exponent_for(target)
    weight = F.pow("source_tokens", exponent) / sizes.power_sum(exponent)
    return sources_df.withColumns(
        {
            "source_weight": weight,
            "quota": weight * (target.budget * sizes.power_sum(1)),
        }
    )


def _schedule_blocks(blocks_df: DataFrame, seed: int) -> DataFrame:
    """Return each (block, epoch) that starts within its source's quota, with its token offset in ``tokens_before``."""
    epochs_df = blocks_df.withColumn(
        "epoch", F.expr("explode(sequence(0, int(ceil(quota / source_tokens)) - 1))")
    )
    hashed_df = epochs_df.withColumn(
        "turn", F.xxhash64(F.lit(seed), "source_key", "epoch", "block")
    )
    striped_df = hashed_df.withColumn("stripe", F.shiftright("turn", 64 - _STRIPE_BITS))

    epoch_keys = ["source_key", "epoch"]
    stripe_keys = ["source_key", "epoch", "stripe"]
    stripe_totals_df = striped_df.groupBy(*stripe_keys).agg(
        F.sum("block_tokens").alias("stripe_tokens")
    )
    stripe_offset = _exclusive_cumsum(
        "stripe_tokens", Window.partitionBy(*epoch_keys).orderBy("stripe")
    )
    block_offset = _exclusive_cumsum(
        "block_tokens", Window.partitionBy(*stripe_keys).orderBy("turn", "block")
    )
    joined_df = striped_df.join(
        stripe_totals_df.select(*stripe_keys, stripe_offset.alias("shift")), stripe_keys
    )
    offsets_df = joined_df.withColumn(
        "tokens_before", F.expr("epoch * source_tokens + shift") + block_offset
    )
    return offsets_df.filter("tokens_before < quota").select(
        *epoch_keys, "block", "tokens_before", "quota", "source_weight"
    )
