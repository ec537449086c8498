"""Spark session setup, tuning settings and concurrent execution of independent actions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression takes longer than planning a wide projection.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The JIT skips larger methods, so a single method cleaning 32 fields would run interpreted, at half the speed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(
    app_name: str = "duebook",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, it is left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a new session with the config of ``spark`` overridden by ``settings``, leaving ``spark`` unchanged."""
    session = spark.newSession()
    for key, value in [
        *spark.conf.getAll.items() - session.conf.getAll.items(),
        *settings.items(),
    ]:
        session.conf.set(key, value)
    return session


@dataclass(frozen=True)
class StrategyThreshold:
    """A configurable size threshold at which an operator switches strategy. It never affects results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum size of the data broadcast to executors.
BROADCAST_BYTES = StrategyThreshold("spark.duebook.broadcastBytes", 32 * 2**20)
# Row count at which a key is considered skewed and may be split across tasks.
SKEW_THRESHOLD_ROWS = StrategyThreshold("spark.duebook.crowdedRows", 50_000)
# Cached input size at which a random forest is no longer fitted concurrently with other models.
FOREST_BYTES = StrategyThreshold("spark.duebook.forestBytes", 256 * 2**20)
# Delivery size at which late rows are consolidated before writing.
GATHER_BYTES = StrategyThreshold("spark.duebook.gatherBytes", 8 * 2**30)
# Maximum number of catalog entries inlined in a query plan instead of joined.
LISTED_CODES = StrategyThreshold("spark.duebook.listedCodes", 10_000)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily override one session setting, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Reports and model fits spend much of their time in short stages, which leave most
    executors idle when run sequentially. The first failure is raised once all actions have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
