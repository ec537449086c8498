from __future__ import annotations

import random

import duckdb
from pyspark.sql import functions as F

from duebook.llm.quality import rules
from duebook.llm.quality.cascade import (
    RuleEstimates,
    apply_rules,
    profile_rules,
    evaluate_quality,
    filter_by_quality,
)
from duebook.llm.quality.rules import TEXT, Measure
from duebook.llm.queries import read_corpus_table, quality_verdicts
from duebook.llm.queries_sql import QUALITY_VERDICTS_SQL
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
)

# One synthetic low-quality text per rule.
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(1, 9),
    "repeated_passages": f"{generate_text(2, 39)} {generate_text(3, 5)} {generate_text(3, 5)}",
    "repeated_lines": generate_text(4, 12) + "\nmenu item" * 4,
    "doubled_words": " ".join(
        f"{word} {word}" for word in generate_text(5, 10).split()
    ),
    "symbols": generate_text(6, 30).replace(" ", " | "),
    "capitals": generate_text(7, 30).upper(),
    "digits": generate_text(8, 30, "0123456789"),
    "odd_word_length": " ".join("abcdefghijkl"),
}


def test_each_rule_rejects_its_low_quality_example(spark):
    borderline_texts = [
        generate_text(1, 10),
        f"{generate_text(2, 40)} {generate_text(3, 5)} {generate_text(3, 5)}",
    ]
    df = make_documents(
        spark, [*LOW_QUALITY_TEXTS.values(), None, *borderline_texts]
    ).withColumns({"kept": F.lit("x"), "words": F.lit(1)})
    ordered_rules = sorted(
        rules.RULES, key=lambda rule: rule is rules.REPEATED_PASSAGES
    )
    rows = sorted(apply_rules(df, ordered_rules).collect())
    assert [row.rejected_by for row in rows] == [
        *LOW_QUALITY_TEXTS,
        "too_few_words",
        None,
        None,
    ]
    assert all(row.kept == (row.rejected_by is None) and row.words == 1 for row in rows)


def test_text_metrics_match_hand_computed_values(spark):
    texts = [
        "a b c d e f\n \n😀 #1\n \na b c d e f\na b c d e f\r",
        "x x x x x x",
        "x x x x x",
    ]
    measures = [
        rules.N_WORDS,
        rules.WORD_CHARS,
        rules.N_SYMBOLS,
        rules.N_DUP_LINES,
        rules.N_REPEAT_WORDS,
    ]
    rows = sorted(
        evaluate_quality(make_documents(spark, texts), report=measures).collect()
    )
    assert [[row[measure.name] for measure in measures] for row in rows] == [
        [20, 21, 1, 1, 18],
        [6, 6, 0, 0, 6],
        [5, 5, 0, 0, 0],
    ]


def test_query_matches_reference_sql(spark, small_dir, tmp_path):
    rng = random.Random(0)
    fuzz_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\n", "<", "\t"], k=80))
        for _ in range(60)
    ]
    sample_texts = [
        row.text for row in read_corpus_table(spark, small_dir, "documents").collect()
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        *fuzz_texts,
        *sample_texts,
        generate_text(1, 20_000) * 2,
    ]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS FROM '{tmp_path}/documents.parquet/*.parquet'"
        )
        expected = conn.sql(QUALITY_VERDICTS_SQL).fetchall()
    assert_same_rows(quality_verdicts(spark, str(tmp_path)).collect(), expected)


def test_rules_short_circuit_after_first_rejection(spark):
    raising_rule = Measure(
        "trap", (TEXT,), lambda text: F.assert_true(F.length(text) > 5).isNotNull()
    )
    rows = sorted(
        apply_rules(
            make_documents(spark, ["tiny", generate_text(1, 20)]),
            [rules.TOO_FEW_WORDS, raising_rule],
        ).collect()
    )
    assert [row.kept for row in rows] == [False, True]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    shared = Measure("shared", (), F.lit)
    cheap, redundant, noop = (
        Measure(name, (), F.lit) for name in ("cheap", "twin", "idle")
    )
    costly, amortised = (
        Measure(name, (shared,), F.lit) for name in ("costly", "rider")
    )
    costs = {shared: 1000, cheap: 10, redundant: 20, noop: 5, costly: 10, amortised: 10}
    outcomes = {
        frozenset({cheap, redundant}): 30,
        frozenset({costly}): 50,
        frozenset({amortised}): 2,
        frozenset(): 100,
    }
    input_rules = [noop, amortised, costly, redundant, cheap]
    assert RuleEstimates(costs, outcomes).order(input_rules) == [
        cheap,
        costly,
        amortised,
        noop,
        redundant,
    ]
    assert (
        RuleEstimates(costs, outcomes).order(input_rules, known=[shared])[0] == costly
    )


def test_profiling_estimates_cost_and_selectivity(spark):
    digest = Measure(
        "digest", (TEXT,), lambda text: F.sha2(F.repeat(text, 20_000), 512)
    )
    slow = Measure(
        "slow", (TEXT, digest), lambda text, hashed: F.length(text) < F.length(hashed)
    )
    quick = Measure("quick", (TEXT,), lambda text: F.length(text) < 99)
    texts = [generate_text(seed, 5 if seed % 4 else 50) for seed in range(200)]
    estimates = profile_rules(make_documents(spark, texts), [slow, quick])
    assert estimates.outcomes == {frozenset({slow, quick}): 150, frozenset(): 50}
    assert estimates.order([slow, quick]) == [quick, slow]


def test_quality_filter_agrees_with_labels(spark, sample_dir):
    retained_ids = set(
        collect_by_id(
            filter_by_quality(read_corpus_table(spark, sample_dir, "documents")).select(
                "doc_id"
            )
        )
    )
    labels = read_corpus_table(spark, sample_dir, "labels").collect()
    high_quality_ids, low_quality_ids = (
        {row.doc_id for row in labels if row.quality == quality} for quality in (1, 0)
    )
    assert len(high_quality_ids & retained_ids) >= 0.96 * len(high_quality_ids)
    assert len(low_quality_ids & retained_ids) <= 0.02 * len(low_quality_ids)
