"""Build a mixed, tokenized training corpus from raw documents.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR TARGET

Each stage takes the session, the previous stage's output and the data directory. Its result is checkpointed
as Parquet in the shared directory, so losing an executor never causes an earlier stage to be recomputed.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.cluster.session import build_session
from duebook.cluster.workspace import temporary_tables, create_working_dir
from duebook.llm.common.frames import ensure_parallelism, unpack_row, pack_row
from duebook.llm.duplicates.texts import drop_near_duplicates
from duebook.llm.language.identify import filter_by_language_score, train_language_model
from duebook.llm.mixing import mix_sources, word_count
from duebook.llm.quality.cascade import filter_by_quality
from duebook.llm.queries import PIECE_MODEL, read_corpus_table, get_tokenizer_path
from duebook.llm.tokens.pieces import encode_pieces


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, contain no letters, or match none of the languages labelled in ``lang``.

    With fewer than two labelled languages there is nothing to classify, so every document with a letter is kept.
    """
    return filter_by_language_score(
        ensure_parallelism(docs), train_language_model(docs)
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive, or have too many symbols, capitals or digits."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents to balance the sources, returning one row per draw. Documents without words are dropped."""
    packed_df = docs.select("doc_id", "source", word_count().alias("words"), pack_row())
    return unpack_row(mix_sources(packed_df, tokens=F.col("words")))


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's id, language, source, SentencePiece ``ids`` and token count. Null text has no ids."""
    encoded_df = encode_pieces(docs, get_tokenizer_path(PIECE_MODEL))
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "ids",
        F.size("ids").cast("bigint").alias("n_tokens"),
    )


STAGES = [
    ("language_id", identify_languages),
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("sentencepiece", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the ``documents`` table, deleting each checkpoint once the next one is written."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        with temporary_tables():
            result_df, stage_dir = stage(spark, docs, sf_dir), create_working_dir(
                spark, name
            )
            result_df.write.parquet(f"{stage_dir.location}/docs")
        docs = spark.read.schema(result_df.schema).parquet(f"{stage_dir.location}/docs")
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a mixed, encoded training corpus."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("target", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.target)


if __name__ == "__main__":
    main()
