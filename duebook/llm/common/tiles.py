"""Pairwise comparison of rows within arbitrarily large groups, using tiles of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from duebook.cluster.skew import join_lookup
from duebook.cluster.workspace import to_struct_type, materialise
from duebook.llm.common.batches import ship_library


class Tile(NamedTuple):
    """A pair of non-empty slices from one group. Both sides may be the same slice."""

    left: pa.Table
    right: pa.Table

    def own_pairs(self) -> np.ndarray:
        """Return a mask of the (left, right) row pairs to compare. Each pair belongs to only one tile per group."""
        mask = np.ones((len(self.left), len(self.right)), bool)
        return np.triu(mask, 1) if self.left is self.right else mask


def map_tiles(
    df: DataFrame,
    group_cols: Sequence[str],
    compare: Callable[[Tile], pa.Table],
    schema: str,
    row_weight: Column,
    is_resolved: Column | None = None,
) -> DataFrame:
    """Group ``df`` by ``group_cols``, hash each group into slices by ``id``, and apply ``compare`` to each tile.

    ``row_weight`` is the fraction of a slice that a row occupies. Most groups fit in one slice and are shuffled once;
    larger ones are spread across many tasks. Pairs are never materialised as rows. Two ``is_resolved`` rows need no
    comparison and are never paired. ``df`` is scanned more than once, so pass a materialised table.
    """
    ship_library(df.sparkSession)
    is_resolved = F.lit(False) if is_resolved is None else is_resolved
    slice_counts = df.groupBy(*group_cols).agg(
        F.ceil(F.sum(F.when(is_resolved, 0).otherwise(row_weight))).alias(
            "open_slices"
        ),
        F.ceil(F.sum(F.when(is_resolved, row_weight).otherwise(0))).alias(
            "settled_slices"
        ),
        F.count("*").alias("members"),
    )
    pending_groups = materialise(
        slice_counts.where("open_slices > 0 AND members > 1").drop("members"), "slices"
    )

    id_hash = F.xxhash64("id")
    num_pending = F.col("open_slices")
    num_resolved = F.col("settled_slices")
    slice_id = F.when(
        is_resolved, num_pending + F.pmod(id_hash, num_resolved)
    ).otherwise(F.pmod(id_hash, num_pending))
    num_replicas = F.when(is_resolved, num_pending).otherwise(
        num_pending + num_resolved
    )
    replicated_df = join_lookup(df, pending_groups, group_cols).select(
        *df.columns,
        slice_id.alias("own"),
        F.explode(F.sequence(F.lit(0), num_replicas - 1)).alias("partner"),
    )
    tiled_df = replicated_df.withColumns(
        {"first": F.least("own", "partner"), "second": F.greatest("own", "partner")}
    )
    empty_result = to_arrow_schema(to_struct_type(schema)).empty_table()

    def compare_tile(table: pa.Table) -> pa.Table:
        if table["first"][0] == table["second"][0]:
            return compare(Tile(table, table))
        is_left = pc.equal(table["own"], table["first"])
        tile = Tile(table.filter(is_left), table.filter(pc.invert(is_left)))
        return compare(tile) if len(tile.left) and len(tile.right) else empty_result

    return (
        tiled_df.drop("partner")
        .groupBy(*group_cols, "first", "second")
        .applyInArrow(compare_tile, schema)
    )
