"""Tests for workbook export, file ingestion and delivery reading. All names and malformed lines are synthetic."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from duebook.cluster.session import session_setting
from duebook.cluster.workspace import create_small_dataframe
from duebook.plans.export import export_workbooks
from duebook.plans.ingest import ingest_files
from duebook.plans.monthly import Layout
from duebook.plans.profile import profile_delivery
from duebook.plans.score import score_delivery
from duebook.plans.workbooks import load_workbooks
from duebook.queries.inputs import RAW
from duebook.schema import PERSONAL_COLUMNS, RAW_COLUMNS, SHEET_SCHEMA
from duebook.sources.deliveries import HeaderMismatchError, land_delivery, read_delivery
from duebook.sources.landed_files import read_landed_lines
from tests.helpers import (
    HEADER,
    assert_same_rows,
    read_data_files,
    line_table,
    raw_line,
    raw_row,
    raw_table,
    read_report,
    write_table,
)


def write_workbooks(spark, location, row_counts: dict[int, int]) -> str:
    rows = [(workbook_id, 1, list(RAW_COLUMNS)) for workbook_id in row_counts]
    for workbook_id, row_count in row_counts.items():
        for row_no in range(row_count + 1, 1, -1):
            cells = raw_row(
                numero_de_obligacion=str(row_no),
                nombre_completo='A\t"B"',
                fecha_de_nacimiento="46142",
            )
            rows.append((workbook_id, row_no, list(cells.values())))
    return write_table(create_small_dataframe(spark, rows, SHEET_SCHEMA), location)


def test_export_writes_ordered_parts_readable_as_delivery(spark, tmp_path):
    export_workbooks(
        spark,
        write_workbooks(spark, tmp_path / "sheets", {7: 11}),
        str(tmp_path / "out"),
        rows_per_file=5,
    )

    parts = [
        content.decode().splitlines()
        for _, content in sorted(read_data_files(tmp_path / "out/tsv").items())
    ]
    assert [(part[0], len(part)) for part in parts] == [
        (HEADER, 6),
        (HEADER, 6),
        (HEADER, 2),
    ]
    assert [line for part in parts for line in part[1:]] == [
        raw_line(
            numero_de_obligacion=str(row_no),
            nombre_completo='"A\t""B"""',
            fecha_de_nacimiento="2026-04-30",
        )
        for row_no in range(2, 13)
    ]
    delivery_df = read_delivery(spark, str(tmp_path / "out/tsv")).checked_rows()
    assert tuple(delivery_df.columns) == RAW_COLUMNS
    assert [row.nombre_completo for row in delivery_df.collect()] == ['A\t"B"'] * 11


def test_workbooks_with_header_variants_preserve_serial_dates_and_all_rows(
    spark, tmp_path
):
    name = '"A\t\\\nB'
    pascal_case_columns = [column.title().replace("_", "") for column in RAW_COLUMNS]
    cells = [
        cell or ""
        for cell in raw_row(
            nombre_completo=name, fecha_de_cancelacion="46142.75"
        ).values()
    ]
    layout = Layout(str(tmp_path / "base"))

    def load(folder: str, headers: dict) -> list:
        rows = [
            (workbook_id, 1, header)
            for workbook_id, header in headers.items()
            if header
        ]
        rows += [
            (workbook_id, row_no, row)
            for workbook_id in headers
            for row_no, row in enumerate([[*cells, "more"], []], 2)
        ]
        zone_df = load_workbooks(
            spark,
            write_table(
                create_small_dataframe(spark, rows, SHEET_SCHEMA), tmp_path / folder
            ),
            layout,
        )
        return zone_df.select("nombre_completo", "credito_cerrado").collect()

    invalid_headers = {
        3: [*pascal_case_columns, "extra"],
        4: [" Anio", *pascal_case_columns[1:]],
        5: None,
    }
    valid_headers = {
        1: pascal_case_columns,
        2: [f"_{column.upper()}" for column in RAW_COLUMNS],
    }
    assert_same_rows(
        load("first", valid_headers | invalid_headers),
        [(name, True), (None, False)] * 2,
    )
    assert_same_rows(
        load("second", {1: pascal_case_columns, 2: pascal_case_columns[::-1]}),
        [(name, True), (None, False)],
    )
    assert [
        row["workbook_id"] for row in read_report(layout.analytics("refused_workbooks"))
    ] == ["2"]

    for any_spelling in (False, True):
        output_dir = tmp_path / f"export {any_spelling}"
        export_workbooks(
            spark, str(tmp_path / "second"), str(output_dir), any_spelling=any_spelling
        )
        assert [
            b"2026-04-30" in content
            for content in read_data_files(output_dir / "tsv/workbook_id=1").values()
        ] == [any_spelling]


def test_restarted_export_skips_only_complete_workbooks(spark, tmp_path):
    output_dir = tmp_path / "out"
    export_workbooks(
        spark, write_workbooks(spark, tmp_path / "first", {1: 2, 2: 2}), str(output_dir)
    )
    completed_files = read_data_files(output_dir / "tsv/workbook_id=1")
    (output_dir / "tsv/workbook_id=3/part=00000").mkdir(parents=True)
    (output_dir / "tsv/workbook_id=3/part=00000/half.txt").write_text(
        "left by a stopped run"
    )

    report_df = export_workbooks(
        spark,
        write_workbooks(spark, tmp_path / "second", {1: 2, 2: 3, 3: 1}),
        str(output_dir),
    )

    assert_same_rows(report_df.collect(), [(1, 3, False), (2, 4, True), (3, 2, True)])
    assert read_data_files(output_dir / "tsv/workbook_id=1") == completed_files
    assert read_delivery(spark, str(output_dir / "tsv")).checked_rows().count() == 6


def test_ingest_loads_rejects_and_quarantines_idempotently(spark, tmp_path):
    landing_dir = tmp_path / "landed"
    landing_dir.mkdir()
    valid_line = raw_line(
        nombre_completo='"A\t""B"""',
        sexo="  ",
        destino='""',
        fecha_de_cancelacion="C:\\",
    )
    lines = [
        f"\ufeff{HEADER}",
        valid_line,
        "",
        "cut\tshort",
        f"{valid_line}\textra",
        raw_line(sexo='5"'),
        valid_line,
    ]
    (landing_dir / "good.tsv").write_bytes("\r\n".join(lines).encode())
    (landing_dir / "headless.tsv").write_text(
        raw_line(nombre_completo="PERSONA INVENTADA")
    )

    for _ in range(2):
        loaded_df, malformed_df, rejected_df = ingest_files(
            spark, str(landing_dir), str(tmp_path / "out")
        )

    values_df = loaded_df.select(
        "line_no", "nombre_completo", "sexo", "destino", "fecha_de_cancelacion"
    )
    assert_same_rows(
        values_df.collect(),
        [(line_no, 'A\t"B"', "  ", None, "C:\\") for line_no in (2, 7)],
    )
    reasons = dict(malformed_df.select("line_no", "reason").collect())
    assert reasons == {4: "too_few_fields", 5: "too_many_fields", 6: "broken_quoting"}
    (rejected_file,) = rejected_df.collect()
    assert rejected_file.file_path.endswith("headless.tsv") and "INVENTADA" not in str(
        rejected_file
    )
    assert (
        read_delivery(spark, str(tmp_path / "out/loaded")).checked_rows().count() == 2
    )


def test_reingesting_fixed_or_newly_rejected_file_leaves_no_stale_rows(spark, tmp_path):
    batches = [
        ({1: [HEADER, raw_line(), "cut"], 2: [HEADER, raw_line()]}, [[1, 2], [1], []]),
        ({1: [HEADER, raw_line(), raw_line()]}, [[1, 1, 2], [], []]),
        ({1: ["wrong", raw_line()]}, [[2], [], [1]]),
    ]
    for batch_id, (files, expected) in enumerate(batches):
        outputs = ingest_files(
            spark,
            write_table(line_table(spark, files), tmp_path / f"{batch_id}"),
            str(tmp_path / "out"),
        )
        assert [
            sorted(row.file_id for row in df.collect()) for df in outputs
        ] == expected


def test_line_numbers_are_preserved_across_input_partitions(spark, tmp_path):
    (tmp_path / "long.tsv").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 3001))
    )
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", 1000):
        lines_df = read_landed_lines(spark, str(tmp_path))
    assert sorted((row.line_no, int(row.line)) for row in lines_df.collect()) == [
        (n, n) for n in range(1, 3001)
    ]


def test_landing_preserves_all_values_except_empty_strings(
    spark, awkward_dir, tmp_path
):
    raw_df = RAW.read(spark, awkward_dir)
    expected = [[value or None for value in row] for row in raw_df.collect()]
    assert_same_rows(
        land_delivery(raw_df, str(tmp_path)).checked_rows().collect(), expected
    )
    assert_same_rows(
        read_delivery(spark, str(tmp_path)).checked_rows().collect(), expected
    )


@pytest.mark.parametrize(
    "marks",
    ['"\\\t #\x00\x1a\x85\u2028\ufeff', "\r", '\r\n"\x00'],
    ids=["on one line", "returns", "line breaks"],
)
def test_landing_preserves_control_characters_at_record_boundaries(
    spark, tmp_path, marks
):
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in itertools.product(f"a{marks}", repeat=length)
    ]
    raw_df = raw_table(
        spark, *[raw_row(anio=text, fecha_de_cancelacion=text) for text in texts]
    )
    assert_same_rows(
        land_delivery(raw_df.coalesce(2), str(tmp_path)).checked_rows().collect(),
        raw_df.collect(),
    )
    assert_same_rows(
        read_delivery(spark, str(tmp_path)).checked_rows().collect(), raw_df.collect()
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("name", ["PLAIN", '"TWO\nLINES"'])
@pytest.mark.usefixtures("as_if_huge")
def test_single_large_file_is_distributed_across_partitions(
    spark, tmp_path, name, line_end
):
    lines = [
        f"\ufeff{HEADER}",
        *[raw_line(nombre_completo=name, fecha_de_cancelacion="last")] * 200,
        "",
    ]
    (tmp_path / "all.tsv").write_bytes(line_end.join(lines).encode())
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", 2000):
        df = (
            read_delivery(spark, str(tmp_path / "all.tsv"))
            .checked_rows()
            .withColumn("task", F.spark_partition_id())
        )
        rows = df.collect()
    assert [(row.nombre_completo, row.fecha_de_cancelacion) for row in rows] == [
        (name.strip('"'), "last")
    ] * 200
    assert len({row.task for row in rows}) >= 4


@pytest.mark.parametrize(
    "odd_names",
    [
        {10: '"ACME SA'},
        {10: '"ACME SA', 500: '"OTRA SA'},
        {10: '"ACME SA', 500: 'TUBO 5"', 501: '"A" Y "B"'},
    ],
    ids=["unclosed", "two unclosed", "seemingly closed"],
)
def test_unmatched_quotes_are_read_literally_without_losing_rows(
    spark, tmp_path, odd_names
):
    names = dict.fromkeys(range(1000), "PLAIN") | odd_names
    raw_names = names | {700: '"THREE\n\n""LINES""\t"'}
    lines = [
        raw_line(numero_de_obligacion=str(number), nombre_completo=name)
        for number, name in raw_names.items()
    ]
    (tmp_path / "all.tsv").write_text("\n".join([HEADER, *lines]))
    delivery = read_delivery(spark, str(tmp_path))
    actual = (
        delivery.checked_rows()
        .selectExpr("int(numero_de_obligacion)", "nombre_completo")
        .collect()
    )
    assert_same_rows(actual, (names | {700: 'THREE\n\n"LINES"\t'}).items())
    assert delivery.sizes.total == 1000


def test_clean_file_is_still_split_when_read_with_multiline_file(spark, tmp_path):
    (tmp_path / "clean.tsv").write_text(
        "\n".join([HEADER, *[raw_line(sexo="F")] * 1000])
    )
    (tmp_path / "odd one.tsv").write_text(
        "\n".join([HEADER, raw_line(nombre_completo='"TWO\nLINES"')])
    )
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", 2000):
        rows = (
            read_delivery(spark, str(tmp_path))
            .rows.select("sexo", F.spark_partition_id().alias("task"))
            .collect()
        )
    assert len(rows) == 1001
    assert len({row.task for row in rows if row.sexo}) > 15


@pytest.mark.parametrize(
    ("first_lines", "complaint"),
    [
        ([HEADER.replace("anio\tmes", "mes\tanio")], "another order"),
        ([HEADER.replace("sexo", "genero")], "lacks these columns: sexo$"),
        ([raw_line(), HEADER], "lacks these columns: anio, mes"),
    ],
)
def test_header_mismatch_in_one_file_rejects_delivery(
    spark, tmp_path, first_lines, complaint
):
    (tmp_path / "a.tsv").write_text(f"{HEADER}\n{raw_line()}\n")
    (tmp_path / "b.tsv").write_text("\n".join([*first_lines, raw_line()]))
    with pytest.raises(HeaderMismatchError, match=complaint):
        read_delivery(spark, str(tmp_path)).checked_rows()


def test_scoring_error_lists_missing_delivery_columns(spark, tmp_path):
    delivery_path = write_table(
        raw_table(spark, raw_row()).drop("sexo", "valor_cuota"), tmp_path / "delivery"
    )
    with pytest.raises(
        HeaderMismatchError, match="lacks these columns: sexo, valor_cuota$"
    ):
        score_delivery(
            spark, delivery_path, str(tmp_path / "models"), str(tmp_path / "scores")
        )


def test_source_system_column_names_are_accepted(spark, tmp_path):
    pascal_case_columns = [name.title().replace("_", "") for name in RAW_COLUMNS]
    (tmp_path / "file.tsv").write_text(
        "\t".join(pascal_case_columns) + "\n" + raw_line(numero_dias_mora="12")
    )
    table_path = write_table(
        raw_table(spark, raw_row(numero_dias_mora="12")).toDF(*pascal_case_columns),
        tmp_path / "table",
    )
    for source in (str(tmp_path / "file.tsv"), table_path):
        assert [
            row.numero_dias_mora
            for row in read_delivery(spark, source).checked_rows().collect()
        ] == ["12"]


def test_profile_overwrites_seven_sorted_reports_without_personal_data(spark, tmp_path):
    personal_values = dict.fromkeys(PERSONAL_COLUMNS, "PRIVATE")
    raw_df = raw_table(
        spark, *[raw_row(estado=state, **personal_values) for state in "ABBCCC"]
    )
    reports_dir = tmp_path / "reports"

    def read_summary() -> dict:
        return {
            row["metric"]: row["value"] for row in read_report(reports_dir / "summary")
        }

    profile_delivery(
        spark,
        write_table(raw_df.limit(1).drop("moneda"), tmp_path / "narrow"),
        str(reports_dir),
    )
    assert read_summary()["expected_columns_match"] == "false"

    profile_delivery(spark, write_table(raw_df, tmp_path / "whole"), str(reports_dir))
    assert (
        read_summary().items()
        >= {
            "rows": "6",
            "expected_columns_match": "true",
            "cut_off_date": "2026-04-30",
        }.items()
    )
    assert [
        row["value"] for row in read_report(reports_dir / "distribution_estado")
    ] == ["C", "B", "A"]
    assert [
        b"PRIVATE" in content for content in read_data_files(reports_dir).values()
    ] == [False] * 7
