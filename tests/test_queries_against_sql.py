"""Tests that every query expressible in SQL returns the same rows as its DuckDB reference query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from duebook.queries import (
    features_sql,
    intake_sql,
    labels_sql,
    portfolio_sql,
    scores_sql,
    streams_sql,
    zone_sql,
)
from duebook.queries.index import discover_queries
from tests.helpers import LARGE_DATA_CONF, assert_matches_sql

# Each <NAME>_SQL constant holds the reference SQL for the query <name>.
REFERENCE_SQL_BY_QUERY = {
    constant_name.removesuffix("_SQL").lower(): sql
    for module in (
        intake_sql,
        zone_sql,
        labels_sql,
        features_sql,
        scores_sql,
        portfolio_sql,
        streams_sql,
    )
    for constant_name, sql in vars(module).items()
    if constant_name.endswith("_SQL")
}

# Queries that use a different execution plan for large or skewed input.
SIZE_DEPENDENT_QUERIES = (
    "export_sheets_to_tsv",
    "ingest_raw_files",
    "quarantine_invalid_rows",
    "profile_distributions",
    "active_distributions",
    "build_trusted_zone",
    "correction_impact",
    "upsert_corrections",
    "model_frame",
    "train_test_split",
    "target_combined_rule",
    "metrics_table",
    "threshold_for_recall",
    "score_deciles",
    "collections_worklist",
    "segment_model_quality",
    "preventive_watchlist",
    "stream_latest_corrections",
)

CASES = [
    *[
        (tables, name)
        for tables in ("awkward", "empty", "sample")
        for name in REFERENCE_SQL_BY_QUERY
    ],
    *[("huge", name) for name in SIZE_DEPENDENT_QUERIES],
]


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, empty_dir, sample_dir):
    """Yield futures for the selected cases, run four at a time: one query on small tables leaves most cores idle."""
    data_dirs = {
        "awkward": awkward_dir,
        "empty": empty_dir,
        "sample": sample_dir,
        "huge": awkward_dir,
    }

    def compare(tables: str, name: str) -> None:
        session = spark.newSession()
        for key, value in LARGE_DATA_CONF.items() if tables == "huge" else ():
            session.conf.set(key, value)
        assert_matches_sql(
            discover_queries()[name](session, data_dirs[tables]),
            REFERENCE_SQL_BY_QUERY[name],
            data_dirs[tables],
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["tables"], case["name"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()
