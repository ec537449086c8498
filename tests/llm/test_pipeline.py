from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from duebook.cluster.workspace import materialise
from duebook.llm import queries
from tests.helpers import get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    generate_text,
)

QUERIES = [
    queries.stored_token_ids,
    queries.document_languages,
    queries.license_findings,
    queries.text_duplicate_classes,
    queries.url_verdicts,
    queries.source_mix,
    queries.sentence_pieces,
    queries.quality_verdicts,
    queries.embedding_duplicate_classes,
    queries.page_texts,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_corpus(spark, small_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents", "pages", "embeddings"):
        queries.read_corpus_table(spark, small_dir, name).limit(0).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_give_empty_results(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    "query", [queries.license_findings, queries.source_mix, queries.quality_verdicts]
)
def test_rule_based_queries_avoid_python_udfs_and_cross_joins(spark, small_dir, query):
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop",
        get_executed_plan(query(spark, small_dir)),
    )


def test_each_stage_handles_edge_case_rows_and_column_collisions(spark):
    # Two synthetic languages, a skewed source distribution, and injected duplicate and low-quality texts.
    clean_texts = [
        generate_text(seed, 200, "abcdefgh" if seed % 2 else "mnopqrst")
        for seed in range(90)
    ]
    injected = {
        100: clean_texts[0],
        101: replace_random_words(clean_texts[1], 1, 0),
        102: clean_texts[2].replace(" ", "### "),
    }
    edge_cases = dict(enumerate(EDGE_CASE_TEXTS[:6], 200))
    rows = [
        (doc_id, text, "ab"[doc_id % 2], "hot" if doc_id < 70 else None)
        for doc_id, text in enumerate(clean_texts)
    ]
    rows += [
        rows[5],
        *[
            (doc_id, text, None, "hot")
            for doc_id, text in (injected | edge_cases).items()
        ],
    ]
    ids, texts, langs, sources = zip(*rows, strict=True)
    colliding_columns = {
        name: F.lit("own")
        for name in ("row", "id", "words", "score", "kept", "epoch", "n_tokens", "ids")
    }
    docs_df = (
        make_documents(spark, texts, ids, langs, sources)
        .withColumns(colliding_columns)
        .coalesce(2)
    )

    ids_per_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialise(stage(spark, docs_df, "unused"), "stage")
        assert result_df.dtypes == docs_df.dtypes
        ids_per_stage.append(
            sorted(row.doc_id for row in result_df.collect() if row.epoch == "own")
        )
        docs_df = result_df
    after_language, after_quality, after_dedup, after_mixing = ids_per_stage
    assert set(ids) - set(after_language) == {200, 201, 202, 203}
    assert after_quality == sorted([*range(90), 5, 100, 101])
    assert after_dedup == list(range(90))
    assert len(after_mixing) == 72
    assert sum(doc_id >= 70 for doc_id in after_mixing) == 30

    tokenizer = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.PIECE_MODEL)
    )
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs_df, "unused").collect()
    assert sorted((row.doc_id, row.ids) for row in encoded) == [
        (i, tokenizer.encode(clean_texts[i])) for i in after_mixing
    ]


def test_end_to_end_run_returns_clean_deduplicated_documents(spark, small_dir):
    texts = {
        row.doc_id: row.text
        for row in queries.read_corpus_table(spark, small_dir, "documents").collect()
    }
    low_quality_ids = {
        row.doc_id
        for row in queries.read_corpus_table(spark, small_dir, "labels").collect()
        if not row.quality
    }
    tokenizer = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.PIECE_MODEL)
    )
    decoded = {
        row.doc_id: tokenizer.decode(row.ids)
        for row in corpus_pipeline.run(spark, small_dir).collect()
    }
    assert decoded.items() <= texts.items()
    assert len(set(decoded.values())) == len(decoded) > len(texts) / 2
    assert low_quality_ids.isdisjoint(decoded)
