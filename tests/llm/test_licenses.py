from __future__ import annotations

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from duebook.llm.licenses.scan import _normalise_case, scan_licenses
from duebook.llm.licenses.templates import TEMPLATES, Template
from duebook.llm.queries import read_corpus_table, license_findings
from tests.helpers import get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
)

LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def by_brute_force(text) -> tuple:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    candidates = [
        (phrase.split(), label)
        for phrase, label in LICENSE_PHRASES.items()
        if phrase.split()[0] in words
    ]
    matches = [
        (i, label)
        for ngram, label in candidates
        for i in range(len(words))
        if words[i : i + len(ngram)] == ngram
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_finds_common_license_names_at_exact_positions(spark, small_dir, tmp_path):
    rng = random.Random(0)
    fragments = [
        "GNU general",
        "Public",
        "public license",
        "LICENSE",
        "cc",
        "by",
        "MIT",
        "apache",
        "mít",
        "gnu",
    ]
    fuzz_texts = [" ".join(rng.choices(fragments, k=60)) for _ in range(40)]
    special_cases = [
        "CC-BY cc_by CC\nBY",
        "MIT License",
        "submit license",
        generate_text(1, 30_000) + " mit license",
    ]
    sample_texts = [
        row.text for row in read_corpus_table(spark, small_dir, "documents").collect()
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        *special_cases,
        "cc by " * 3000,
        *sample_texts,
    ]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")

    rows = collect_by_id(license_findings(spark, str(tmp_path)))
    assert [tuple(rows[i])[1:6] for i in range(len(texts))] == list(
        map(by_brute_force, texts)
    )
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in rows.values()
    )
    assert all(row.score == (1.0 if row.labels else 0.0) for row in rows.values())


def test_fuzzy_match_tolerates_edits_by_merging_neighbouring_diagonals(spark):
    words = generate_text(5, 40).split()
    texts = [
        " ".join(["before", "that", *words, "after"]),
        " ".join([*words[:12], "two", "more", *words[12:25], *words[26:]]),
        " ".join([*words[:20], generate_text(6, 30), *words[20:]]),
        " ".join(words[:15]),
        " ".join([*words, *words]),
    ]
    rows = collect_by_id(
        scan_licenses(
            make_documents(spark, texts),
            [Template("own", " ".join(words), exact=False)],
        )
    )
    assert [
        [(span.first_word, span.last_word, span.score) for span in rows[i].spans]
        for i in range(5)
    ] == [
        [(2, 41, 1.0)],
        [(0, 40, 39 / 41)],
        [],
        [],
        [(0, 39, 1.0), (40, 79, 1.0)],
    ]


def test_finds_standard_notices_with_null_ids_duplicates_and_column_collisions(spark):
    notice = (
        "Permission is hereby granted, free of all charge, to any person obtaining a copy of this code and "
        "associated documentation files (the Software), to deal in the Software without restriction."
    )
    df = make_documents(
        spark,
        [notice, "CC BY-NC 4.0", "CC BY-NC 4.0", "All rights reserved."],
        ids=[1, 2, 2, None],
    )
    colliding_df = df.withColumns(
        {name: F.lit(0) for name in ("words", "place", "template", "spans", "n_words")}
    )
    actual = [
        (row.doc_id, [span.label for span in row.spans])
        for row in scan_licenses(colliding_df).collect()
    ]
    assert sorted(actual, key=str) == [
        (1, ["mit"]),
        (2, ["cc-by", "cc-by-nc"]),
        (None, ["all-rights-reserved"]),
    ]


def test_word_regex_splits_only_on_ascii_separators_without_character_ranges(
    spark, tmp_path
):
    # Synthetic inputs: a license name with each kind of character between its words.
    separators = map(
        chr,
        [
            *range(0x100),
            0x130,
            0x2028,
            0x212A,
            0x3000,
            0xFFFD,
            0xFFFF,
            0x1F600,
            0x10FFFF,
        ],
    )
    texts = [*EDGE_CASE_TEXTS, *[f"MIT{separator}License" for separator in separators]]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")

    findings_df = license_findings(spark, str(tmp_path))
    patterns = re.findall(r", (\[\S+\]\+), 0\)", get_executed_plan(findings_df))
    assert patterns and not any("-" in pattern for pattern in patterns)
    rows = collect_by_id(findings_df)
    assert [tuple(rows[i])[1:6] for i in range(len(texts))] == list(
        map(by_brute_force, texts)
    )


def test_plan_does_not_call_translate_on_full_text(spark, small_dir):
    plan = get_executed_plan(
        scan_licenses(read_corpus_table(spark, small_dir, "documents"))
    )
    (split_node,) = [node for node in plan.splitlines() if "AS text_hash" in node]
    assert "regexp_extract_all" in split_node and "translate" not in split_node


@pytest.fixture(params=["en", "tr"])
def machine_locale(request, spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag(request.param))
    yield
    locale_class.setDefault(original_locale)


# Synthetic license names and texts with unusual Unicode case mappings.
@pytest.mark.parametrize(
    ("name", "matching", "others"),
    [
        (
            "kind work",
            ["KIND Work", "É KIND WORK"],
            ["\N{KELVIN SIGN}ind work", "KİND work", "kınd work", None],
        ),
        ("Été libéré", ["ÉTé LIBéRé"], ["été libéré", "ÉTÉ LIBÉRÉ", ""]),
    ],
)
def test_matching_is_case_insensitive_for_ascii_only(
    spark, machine_locale, name, matching, others
):
    rows = collect_by_id(
        scan_licenses(make_documents(spark, matching + others), [Template("own", name)])
    )
    assert [
        text for i, text in enumerate(matching + others) if rows[i].spans
    ] == matching


def test_case_normalisation_never_maps_non_ascii_to_ascii(spark):
    characters = [
        chr(code_point)
        for code_point in [*range(0x80, 0xD800), *range(0xE000, 0x110000)]
    ]
    df = make_documents(spark, [" ".join(characters)])
    lowered = df.select(_normalise_case(TEMPLATES, F.col("text"))).first()[0].split(" ")
    assert len(lowered) == len(characters) and not any(map(str.isascii, lowered))
