"""From the numbered lines of a delivery's files to its rows, losing none to a stray quote."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.cluster.skew import join_lookup
from duebook.cluster.workspace import materialise
from duebook.functions import tsv
from duebook.schema import RAW_COLUMNS

_RAW_COLUMN_COUNT = len(RAW_COLUMNS)
_LINE_KEY = ["file_id", "line_no"]
_LINE_TEXT = tsv.strip_carriage_return("line")


def parse_raw_records(lines: DataFrame) -> DataFrame:
    """One raw row for each record after a file's header. Only empty lines give none.

    A record spans lines only if it closes as a well-formed record of the full width, and its first and last lines
    are not both rows in themselves. Any other quote is text. Fields beyond the width are dropped, absent ones null.
    Only the lines that may belong to such a record are shuffled, so even one huge file stays spread over many tasks.
    """
    data = lines.filter("line_no > 1").select(*_LINE_KEY, "line")
    spanning = materialise(_assemble_multiline_records(data), "records")
    single = join_lookup(
        data, _explode_spans(spanning).select(*_LINE_KEY), _LINE_KEY, "left_anti"
    )
    records = (
        single.select("line")
        .union(spanning.select("line"))
        .selectExpr(f"{_LINE_TEXT} AS line")
        .filter("line != ''")
    )
    # Behind a generator, a record is split once and not once for each column.
    split = records.selectExpr(
        f"explode(array({tsv.split_fields_lenient('line', _RAW_COLUMN_COUNT)})) AS fields"
    )
    values = [
        f"{tsv.unquote_field_lenient(f'get(fields, {place})')} AS {name}"
        for place, name in enumerate(RAW_COLUMNS)
    ]
    return split.selectExpr(*values)


def _field_count_sql(record: str) -> str:
    return f"array_size({tsv.split_fields(record)})"


def _explode_spans(spans: DataFrame) -> DataFrame:
    return spans.withColumn("line_no", F.explode(F.sequence("first_line", "last_line")))


def _find_candidate_spans(lines: DataFrame) -> DataFrame:
    """Each line that leaves a value open, with the next line that has an odd quote, if that can close it."""
    ends = lines.filter(tsv.has_unbalanced_quotes("line")).selectExpr(
        "file_id",
        "line_no AS first_line",
        f"{_field_count_sql('concat(line, chr(34))')} AS opening_fields",
        f"{_field_count_sql(f'concat(chr(34), {_LINE_TEXT})')} AS closing_fields",
        f"size(split(line, chr(9))) = {_RAW_COLUMN_COUNT} AS is_row",
    )
    along = Window.partitionBy("file_id").orderBy("first_line")
    following = {
        "last_line": "first_line",
        "closing_fields": "closing_fields",
        "next_is_row": "is_row",
    }
    paired = ends.withColumns(
        {name: F.lead(column).over(along) for name, column in following.items()}
    )
    fitting = paired.filter(
        f"opening_fields + closing_fields - 1 <= {_RAW_COLUMN_COUNT} AND NOT (is_row AND next_is_row)"
    )
    return fitting.select("file_id", "first_line", "last_line")


def _assemble_multiline_records(lines: DataFrame) -> DataFrame:
    """The records that span lines, each as one ``line``. Of two that would share a line, the earlier has it."""
    members = join_lookup(
        lines,
        _explode_spans(materialise(_find_candidate_spans(lines), "spans")),
        _LINE_KEY,
    )
    in_order = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    joined = members.groupBy("file_id", "first_line", "last_line").agg(
        F.array_join(in_order, "\n").alias("line")
    )

    along = Window.partitionBy("file_id").orderBy("first_line")
    numbered = joined.filter(
        f"{_field_count_sql(_LINE_TEXT)} = {_RAW_COLUMN_COUNT}"
    ).withColumns(
        {
            "number": F.row_number().over(along),
            "overlaps": F.lag("last_line").over(along) == F.col("first_line"),
        }
    )
    first_of_chain = F.max(
        F.when(F.col("overlaps"), None).otherwise(F.col("number"))
    ).over(along)
    return numbered.withColumn("place", F.col("number") - first_of_chain).filter(
        "place % 2 = 0"
    )
