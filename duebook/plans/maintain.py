"""Jobs that update an existing trusted zone: load a single month or upsert late-arriving corrections."""

from __future__ import annotations

import datetime
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.cluster.session import run_concurrently
from duebook.cluster.workspace import persist_result, materialise, temporary_tables
from duebook.functions.periods import Period, in_period, get_distinct_periods
from duebook.functions.sql_text import sql_in
from duebook.operators import corrections
from duebook.operators.cleaning import clean_delivery
from duebook.operators.ingestion import classify_lines
from duebook.operators.reshape import merge_on_keys
from duebook.operators.validation import period_totals
from duebook.schema import PERIOD_COLUMNS, TRUSTED_SCHEMA
from duebook.settings import DEFAULT_CUTOFF
from duebook.sources import zones
from duebook.sources.deliveries import read_delivery
from duebook.sources.landed_files import read_landed_lines
from duebook.sources.reports import Report, write_report
from duebook.sources.tables import read_if_present, replace_folders, replace_table


@temporary_tables()
def load_period(
    spark: SparkSession,
    source: str,
    zone: str,
    set_aside: str,
    cutoff: datetime.date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Overwrite the zone's partition for the month of ``cutoff`` with the delivery at ``source``.

    Rows from other periods go to this cut-off's partition under ``set_aside``, so a few late-arriving rows
    cannot overwrite a whole month. Returns the zone totals and the set-aside row count for each period.
    """
    period = Period.of(cutoff)
    cleaned_df = clean_delivery(read_delivery(spark, source).checked_rows(), cutoff)
    late_path = f"{set_aside}/cutoff={cutoff}"
    run_concurrently(
        spark,
        partial(
            zones.replace_period, cleaned_df.filter(in_period(period)), zone, period
        ),
        partial(replace_table, cleaned_df.filter(~in_period(period)), late_path),
    )
    late_counts = (
        read_if_present(spark, late_path, TRUSTED_SCHEMA)
        .groupBy(*PERIOD_COLUMNS)
        .agg(F.count("*").alias("set_aside_rows"))
    )
    metrics = merge_on_keys(
        PERIOD_COLUMNS, _read_period_totals(spark, zone), late_counts
    )
    return metrics.select(
        *PERIOD_COLUMNS, "registros", "active_rows", "saldo_total", "set_aside_rows"
    )


@temporary_tables()
def preview_corrections(
    spark: SparkSession, source: str, zone: str, report: str
) -> DataFrame:
    """Write and return a dry-run ``report`` of how :func:`upsert_corrections` would change risk classes and balances."""
    valid_corrections = corrections.usable_corrections(
        corrections.clean_corrections(
            classify_lines(read_landed_lines(spark, source)).loaded
        )
    )
    latest_df = materialise(
        corrections.get_latest_corrections(
            valid_corrections, corrections.IMPACT_COLUMNS
        ),
        "winners",
    )
    impact = corrections.correction_impact(
        zones.read_zone(spark, zone, get_distinct_periods(latest_df)), latest_df
    )
    return write_report(
        Report(impact, [*PERIOD_COLUMNS, "class_before", "class_after"]), report
    )


@temporary_tables()
def upsert_corrections(
    spark: SparkSession, source: str, zone: str, quarantine: str
) -> DataFrame:
    """Upsert the correction files at ``source`` into the zone, keeping the latest version of each obligation.

    Only files containing a corrected obligation are rewritten. Invalid input goes to ``quarantine`` with a reason:
    ``refused_files``, ``malformed`` lines, and corrections ``rejected`` for not identifying an obligation or period.
    Returns the zone totals and the counts of updated and inserted keys for each period.
    """
    zones.prepare_zone_for_update(spark, zone)
    landed_lines = read_landed_lines(spark, source)

    def make_quarantine_task(name: str, df: DataFrame) -> Callable[[], None]:
        return partial(
            replace_folders, df, f"{quarantine}/{name}", landed_lines.select("file_id")
        )

    classified_lines = classify_lines(landed_lines)
    cleaned_df, *_ = run_concurrently(
        spark,
        partial(
            materialise,
            corrections.clean_corrections(classified_lines.loaded),
            "corrections",
        ),
        make_quarantine_task("malformed", classified_lines.malformed),
        make_quarantine_task("refused_files", classified_lines.refused_files),
    )
    latest_df, _ = run_concurrently(
        spark,
        partial(
            materialise,
            corrections.get_latest_corrections(
                corrections.usable_corrections(cleaned_df)
            ),
            "winners",
        ),
        make_quarantine_task("rejected", corrections.rejected_corrections(cleaned_df)),
    )

    target_df = zones.read_zone(
        spark, zone, get_distinct_periods(latest_df), with_file=True
    )
    upsert_counts, affected_file_rows = run_concurrently(
        spark,
        lambda: persist_result(
            corrections.count_updates_and_inserts(target_df, latest_df)
        ),
        lambda: corrections.superseded_rows(target_df, latest_df)
        .select(zones.FILE_COLUMN)
        .distinct()
        .collect(),
    )
    old_files = [file for (file,) in affected_file_rows]
    unchanged_df = corrections.uncorrected_rows(
        target_df.filter(sql_in(zones.FILE_COLUMN, old_files)).drop(zones.FILE_COLUMN),
        latest_df,
    )
    # Preserve any extra columns in the zone; they are null in the corrected rows.
    zones.replace_files(
        unchanged_df.unionByName(latest_df, allowMissingColumns=True), old_files, zone
    )

    metrics = merge_on_keys(
        PERIOD_COLUMNS, _read_period_totals(spark, zone), upsert_counts
    )
    return metrics.select(
        *PERIOD_COLUMNS,
        "registros",
        "active_rows",
        "updated_keys",
        "inserted_keys",
        "saldo_total",
        "mora_total",
    )


def _read_period_totals(spark: SparkSession, zone: str) -> DataFrame:
    return period_totals(read_if_present(spark, zone, TRUSTED_SCHEMA))
