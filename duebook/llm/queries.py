"""Predefined corpus queries. Each applies one operator with default settings to a full table in ``data_dir``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.cluster.workspace import materialise, create_workspace
from duebook.llm.common.frames import ensure_parallelism
from duebook.llm.duplicates.embeddings import find_near_duplicate_vectors
from duebook.llm.duplicates.texts import cluster_near_duplicates
from duebook.llm.language.identify import identify_language, train_language_model
from duebook.llm.licenses.scan import scan_licenses
from duebook.llm.licenses.templates import BASE_TEMPLATES
from duebook.llm.mixing import mix_sources, word_count
from duebook.llm.quality import rules
from duebook.llm.quality.cascade import apply_rules, profile_rules
from duebook.llm.tokens.pieces import encode_and_verify
from duebook.llm.tokens.store import read_token_store, write_token_store
from duebook.llm.web.main_text import extract_main_text, fit_block_tree
from duebook.llm.web.starter_pages import generate_starter_pages
from duebook.llm.web.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    label_by_host_words,
    train_url_model,
)

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read back each document's location, length and checksum."""
    documents = read_corpus_table(spark, data_dir, "documents")
    store_path = create_workspace(spark, "tokens")
    write_token_store(
        documents, store_path, get_tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return (
        read_token_store(spark, store_path, packed=True)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using a model trained with 20% of the documents held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = train_language_model(documents.filter("NOT held_out"))
    return identify_language(ensure_parallelism(documents), model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match positions for the four common license names, detected licenses and the top score per document."""

    def format_labels(spans_col: str) -> Column:
        return F.expr(f"array_join(array_sort(array_distinct({spans_col}.label)), ',')")

    scanned_df = scan_licenses(
        ensure_parallelism(read_corpus_table(spark, data_dir, "documents"))
    )
    return scanned_df.withColumn(
        "base", F.filter("spans", lambda span: span["template"] < len(BASE_TEMPLATES))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("spans").alias("labels"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
    )


def text_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a model trained on URLs labelled by hostname keywords."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(
        pages, train_url_model(label_by_host_words(pages)), URL_RULES
    ).drop("url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance sources with temperature sampling, returning one row for each time a document is sampled."""
    lengths_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count().alias("n_tokens")
    )
    return mix_sources(materialise(lengths_df, "lengths"), tokens=F.col("n_tokens"))


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they round-trip to the original text."""
    documents = ensure_parallelism(read_corpus_table(spark, data_dir, "documents"))
    model_path = get_tokenizer_path(PIECE_MODEL)
    encoded_df = encode_and_verify(documents, model_path)
    return encoded_df.select(
        "doc_id", "ids", F.size("ids").cast("bigint").alias("n_tokens"), "round_trip"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it is too short or repetitive, and whether it passes all rules."""
    documents = read_corpus_table(spark, data_dir, "documents")
    counts = [
        rules.N_WORDS,
        rules.WORD_CHARS,
        rules.N_SYMBOLS,
        rules.N_DUP_LINES,
        rules.N_REPEAT_WORDS,
    ]
    report = [*counts, rules.TOO_FEW_WORDS, rules.REPEATED_PASSAGES]
    evaluated_df = apply_rules(
        ensure_parallelism(documents),
        profile_rules(documents).order(rules.RULES, report),
        report,
    )
    base_failed = F.col(rules.TOO_FEW_WORDS.name) | F.col(rules.REPEATED_PASSAGES.name)
    return evaluated_df.select(
        "doc_id",
        *[F.col(count.name).cast("bigint") for count in counts],
        base_failed.alias("base_failed"),
        "kept",
    )


def embedding_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each embedding's near duplicates within its label, find its connected component, and flag one to keep."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a decision tree trained on the starter pages."""
    extracted_df = extract_main_text(
        ensure_parallelism(read_corpus_table(spark, data_dir, "pages")),
        fit_block_tree(generate_starter_pages()),
    )
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )
