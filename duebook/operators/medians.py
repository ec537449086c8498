"""Compute medians by iterative histogram refinement, without sorting or shuffling the input rows.

Each pass finds the bin containing the median, and the next subdivides only that bin. Bin counts are
independent of row order, so the result is deterministic, which a quantile sketch does not guarantee.
Two passes usually give a rank error within 0.1%, and each further pass reduces it roughly a thousandfold.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from duebook.cluster.workspace import materialise, temporary_tables

_BINS_PER_DOUBLING = 16
_REFINEMENT_BINS = 4096
# Bias that makes the binary exponent of every double positive.
_EXPONENT_SHIFT = 1100
# Materialising a larger fraction of the rows costs more than rescanning the input.
_MAX_MATERIALIZED_FRACTION = 0.25


@dataclass(frozen=True)
class ColumnHistogram:
    """A column's null count and coarse histogram ``bins``, each with size, low, high, mean and variance."""

    nulls: int
    bins: Sequence[Row]


@dataclass(frozen=True)
class _MedianRange:
    """A search range of ``size`` values from ``low`` to ``high``, with the median at 1-based rank ``place``."""

    low: float = -math.inf
    high: float = math.inf
    size: int | None = None
    place: int | None = None

    def holds(self, name: str) -> str:
        return f"{name} >= {self.low!r}D AND {name} <= {self.high!r}D"

    def bin_of(self, name: str) -> str:
        """Return SQL for a bin ID monotonic in column ``name``, or null outside the range. The bin count is bounded."""
        if self.size is None:
            exponent = f"coalesce(log2(abs({name})) + {_EXPONENT_SHIFT}, 0)"
            # The first pass also counts nulls, in a separate bin.
            return f"coalesce(signum({name}) * floor({exponent} * {_BINS_PER_DOUBLING}), double('NaN'))"
        low, high = f"{self.low!r}D", f"{self.high!r}D"
        refined_bin = (
            name
            if self.size <= _REFINEMENT_BINS
            else f"rint(({name} - {low}) / ({high} - {low}) * {_REFINEMENT_BINS})"
        )
        return f"IF({self.holds(name)}, {refined_bin}, NULL)"

    def narrowed(self, bins: Iterable[Row]) -> _MedianRange:
        """Return the range of the bin that contains the median."""
        sorted_bins = sorted(bins, key=lambda bin_row: bin_row.low)
        rank = self.place or (sum(bin_row.size for bin_row in sorted_bins) + 1) // 2
        for bin_row in sorted_bins:
            if rank <= bin_row.size:
                return _MedianRange(bin_row.low, bin_row.high, bin_row.size, rank)
            rank -= bin_row.size
        raise RuntimeError(
            "The rows changed between two passes; store them before asking for their medians"
        )


def compute_histograms(
    rows: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnHistogram]:
    """Compute coarse histograms with per-bin mean and variance, the first pass of :func:`compute_lower_medians`."""
    moments = F.avg("value").alias("mean"), F.var_pop("value").alias("variance")
    return {
        name: ColumnHistogram(
            nulls=sum(bin_row.size for bin_row in bins if bin_row.low is None),
            bins=sorted(
                (bin_row for bin_row in bins if bin_row.low is not None),
                key=lambda bin_row: bin_row.low,
            ),
        )
        for name, bins in _histograms(
            rows, dict.fromkeys(columns, _MedianRange()), *moments
        ).items()
    }


def compute_lower_medians(
    rows: DataFrame,
    columns: Sequence[str],
    tolerance: float = 0.0,
    histograms: Mapping[str, ColumnHistogram] | None = None,
) -> dict[str, float | None]:
    """Return each column's median, or ``None`` if it has no values. Columns must hold finite doubles or nulls.

    For an even number of values, the lower median is returned. ``tolerance`` is the maximum
    rank error, as a fraction of the column's non-null count.
    Pass precomputed ``histograms`` to skip the first pass.
    """
    if not columns:
        return {}
    histograms = histograms or compute_histograms(rows, columns)
    non_null_counts = {
        name: sum(bin_row.size for bin_row in histograms[name].bins) for name in columns
    }
    ranges = {
        name: _MedianRange().narrowed(histograms[name].bins)
        for name in columns
        if non_null_counts[name]
    }

    def get_unconverged_ranges() -> dict[str, _MedianRange]:
        return {
            name: median_range
            for name, median_range in ranges.items()
            if median_range.low < median_range.high
            and median_range.place - 1 > tolerance * non_null_counts[name]
        }

    with temporary_tables():
        if not tolerance and get_unconverged_ranges():
            rows = _filter_to_ranges(
                rows, get_unconverged_ranges(), max(non_null_counts.values())
            )
        while unconverged := get_unconverged_ranges():
            ranges |= {
                name: unconverged[name].narrowed(bins)
                for name, bins in _histograms(rows, unconverged).items()
            }
    return {
        name: ranges[name].low if non_null_counts[name] else None for name in columns
    }


def _filter_to_ranges(
    rows: DataFrame, ranges: Mapping[str, _MedianRange], total: int
) -> DataFrame:
    """Materialise the rows within any of ``ranges`` if they are a small share of ``total`` and several passes remain."""
    sizes = [median_range.size for median_range in ranges.values()]
    if (
        max(sizes) <= _REFINEMENT_BINS
        or sum(sizes) > _MAX_MATERIALIZED_FRACTION * total
    ):
        return rows
    in_any_range = " OR ".join(
        median_range.holds(name) for name, median_range in ranges.items()
    )
    return materialise(rows.select(*ranges).filter(in_any_range), "middles")


def _histograms(
    rows: DataFrame, ranges: Mapping[str, _MedianRange], *measures: Column
) -> dict[str, list[Row]]:
    """Collect the non-empty bins of every range in one scan, with ``measures`` as additional aggregates."""
    names = list(ranges)
    stack_args = ", ".join(
        f"{index}, {ranges[name].bin_of(name)}, {name}"
        for index, name in enumerate(names)
    )
    bins_df = (
        rows.selectExpr(f"stack({len(names)}, {stack_args}) AS (number, bin, value)")
        .filter("bin IS NOT NULL")
        .groupBy("number", "bin")
        .agg(
            F.count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            *measures,
        )
    )
    histograms: dict[str, list[Row]] = {name: [] for name in names}
    for bin_row in bins_df.collect():
        histograms[names[bin_row.number]].append(bin_row)
    return histograms
