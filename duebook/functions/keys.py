"""Anonymized record keys, and the train/test splits and samples derived from them.

All of them depend only on row content, so results are deterministic across
reruns, file layouts and task retries after executor loss.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.functions.sql_text import sql_name

TRAIN = "train"
TEST = "test"

_SPLIT_BUCKETS = 10_000
_SAMPLE_BUCKETS = 2**32


def natural_key() -> Column:
    """Return ``number|anio|mes`` with nulls as empty strings. The key is personal data until it is hashed."""
    key_cols = ("numero_de_obligacion", "anio", "mes")
    return F.concat_ws(
        "|", *[F.coalesce(F.col(name).cast("string"), F.lit("")) for name in key_cols]
    )


def record_key(
    base_key: Column, occurrence: Column | int, salt: Column | str
) -> Column:
    """Return the anonymized key for the ``occurrence``-th row (1-based) of an obligation in a period."""
    return F.sha2(
        F.concat_ws("|", base_key, F.lit(occurrence), F.lit(salt)), 256
    ).alias("record_key")


def obligation_key(salt: str) -> Column:
    """Return the anonymized key for an obligation in a period, which is the record key of its first row."""
    return record_key(natural_key(), 1, salt)


def assign_split(key: Column, test_size: float) -> Column:
    """Assign a ``test_size`` fraction of keys to ``test`` and the rest to ``train``."""
    bucket = F.conv(key.substr(1, 8), 16, 10).cast("bigint") % _SPLIT_BUCKETS
    return F.when(bucket < round(test_size * _SPLIT_BUCKETS), TEST).otherwise(TRAIN)


def is_sampled(key: Column, fraction: float, seed: int) -> Column:
    """Return true for the given ``fraction`` of keys, independently of :func:`assign_split`."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_SAMPLE_BUCKETS)) < round(
        fraction * _SAMPLE_BUCKETS
    )


def fingerprint(columns: Iterable[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of ``columns`` that is sensitive to null positions. Each ``seed`` gives a different hash."""
    hash_args = ", ".join(f"isnull({name}), {name}" for name in map(sql_name, columns))
    return F.expr(f"xxhash64({seed}, {hash_args})")
