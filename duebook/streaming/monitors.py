"""Streaming aggregations that keep small reports up to date.

The state holds one row per report row, so no watermark is needed and late data is never dropped.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from duebook.cluster.session import clone_session
from duebook.operators.cleaning import clean_delivery
from duebook.operators.evaluation import (
    EXPOSURE_COLUMNS,
    OUTCOME_COLUMNS,
    PRECISION_AND_RECALL,
    prediction_metrics,
)
from duebook.operators.validation import delinquency_buckets
from duebook.schema import RUN_MODEL_KEY
from duebook.settings import DEFAULT_CUTOFF
from duebook.sources.tables import replace_table
from duebook.streaming.arrivals import start_query

# Input rows are partially aggregated by the tasks that read them. Only those aggregates reach the state store
# partitions, each of which writes files in every micro-batch, so more partitions would only add overhead.
_STATE_PARTITIONS = 2


def monitor_session(spark: SparkSession) -> SparkSession:
    """Return a session with few shuffle partitions for reading a monitor's input stream.

    Any other session produces the same reports, but at a higher cost.
    """
    return clone_session(
        spark, {"spark.sql.shuffle.partitions": str(_STATE_PARTITIONS)}
    )


def buckets_by_period(
    raw: DataFrame, cutoff: datetime.date = DEFAULT_CUTOFF
) -> DataFrame:
    return delinquency_buckets(clean_delivery(raw, cutoff), per_period=True)


def score_metrics(scores: DataFrame) -> DataFrame:
    return prediction_metrics(scores).select(
        *RUN_MODEL_KEY, *OUTCOME_COLUMNS, *PRECISION_AND_RECALL, *EXPOSURE_COLUMNS
    )


def start_bucket_monitor(
    raw: DataFrame,
    output: str,
    progress: str,
    cutoff: datetime.date = DEFAULT_CUTOFF,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish each period's delinquency buckets after every batch of raw rows."""
    return _write_running_totals(
        buckets_by_period(raw, cutoff), output, progress, interval
    )


def start_score_monitor(
    scores: DataFrame, output: str, progress: str, interval: str | None = None
) -> StreamingQuery:
    """Publish each model's outcome counts, precision, recall and exposure after every batch of scores."""
    return _write_running_totals(score_metrics(scores), output, progress, interval)


def _write_running_totals(
    totals_df: DataFrame, output: str, progress: str, interval: str | None
) -> StreamingQuery:
    """Overwrite ``output`` with the complete totals on every batch, which makes retries idempotent."""
    writer = totals_df.writeStream.outputMode("complete").foreachBatch(
        lambda df, _: replace_table(df, output)
    )
    return start_query(writer, progress, interval)
