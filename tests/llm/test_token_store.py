from __future__ import annotations

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from duebook.cluster.session import session_setting
from duebook.cluster.workspace import create_small_dataframe
from duebook.llm.queries import (
    WORD_TOKENIZER,
    read_corpus_table,
    stored_token_ids,
    get_tokenizer_path,
)
from duebook.llm.tokens import addressable_codes
from duebook.llm.tokens.store import read_token_store, lookup_tokens, write_token_store
from duebook.llm.tokens.text_encoder import TextEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(
        Path(get_tokenizer_path(WORD_TOKENIZER)).read_text(encoding="utf-8")
    )


def encode_with_reference(tokenizer, text) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder, texts) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@settings(max_examples=30, deadline=None)
@given(
    st.lists(st.integers(0, 2**32 - 1), max_size=20),
    st.sampled_from([None, [32], [1, 7, 24], [11, 11, 11]]),
)
def test_codes_round_trip_with_sequential_and_random_access(large_values, widths):
    values = np.array([*large_values, *range(700), *large_values], np.uint32)
    encoded = addressable_codes.encode(values, widths)
    indices = np.random.default_rng(0).permutation(len(values))
    assert addressable_codes.decode(encoded).tolist() == values.tolist()
    assert (
        addressable_codes.decode_at(encoded, indices).tolist()
        == values[indices].tolist()
    )


@pytest.mark.parametrize("values", [[], [0], [0] * 512, [2**32 - 1] * 65])
def test_codes_round_trip_edge_cases_and_check_bounds(values):
    encoded = addressable_codes.encode(np.array(values, np.uint32))
    assert addressable_codes.decode(encoded).tolist() == values
    with pytest.raises(IndexError):
        addressable_codes.decode_at(encoded, [len(values)])


def test_skewed_ids_compress_well_and_lookup_reads_few_words():
    values = np.minimum(np.random.default_rng(1).zipf(1.3, 200_000), 49_407).astype(
        np.uint32
    )
    encoded = addressable_codes.encode(values)
    accessed_indices = []

    class ArraySpy:
        def __getitem__(self, indices):
            accessed_indices.extend(indices.ravel())
            return encoded[indices]

    assert encoded.nbytes * 8 / len(values) < 8
    assert addressable_codes.decode_at(ArraySpy(), [values.argmax()]).tolist() == [
        49_407
    ]
    assert len(accessed_indices) < 15 * len(
        addressable_codes.optimal_chunk_widths(values)
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.text("aAsStJÉéßÿ×'.,!?<|> \n ́̌1中") | st.text(), min_size=1, max_size=4
    )
)
def test_wordwise_encoding_matches_reference_tokenizer(encoder, library, texts):
    assert encoder.is_wordwise
    assert encode_texts(encoder, texts) == [
        encode_with_reference(library, text) for text in texts
    ]


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    tokenizer_json = Path(get_tokenizer_path("byte_bpe_50k.json")).read_text(
        encoding="utf-8"
    )
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encode_texts(TextEncoder(tokenizer_json), EDGE_CASE_TEXTS) == [
        encode_with_reference(tokenizer, text) for text in EDGE_CASE_TEXTS
    ]


def test_token_store_round_trips_edge_case_documents_in_id_order(
    spark, library, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 30_000), "no id", "twice", "twice"]
    doc_ids = [9, 3, -(2**62), 7, 2**62, 1, 4, 8, 6, 5, None, 20, 20]
    documents_df = make_documents(spark, texts, doc_ids).withColumns(
        {"tie": F.lit(1), "start": F.lit("x")}
    )
    store_path = str(tmp_path / "a store")
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        write_token_store(
            documents_df, store_path, get_tokenizer_path(WORD_TOKENIZER), 2
        )
    shards = list(Path(store_path, "shards").glob("*.dac"))
    assert len(shards) > 3
    # Simulate a partial shard left by an executor that was lost mid-task.
    Path(store_path, "shards", "000001-lost.dac").write_bytes(b"half a shard")

    sorted_docs = sorted(
        zip(doc_ids, texts, strict=True),
        key=lambda row: (row[0] is not None, row[0] or 0),
    )
    expected, all_token_ids = [], []
    for doc_id, text in sorted_docs:
        token_ids = [*encode_with_reference(library, text), 2]
        expected.append((doc_id, len(all_token_ids), len(token_ids), token_ids))
        all_token_ids += token_ids
    assert [
        tuple(row)
        for row in read_token_store(spark, store_path).orderBy("start").collect()
    ] == expected

    valid_positions = [*range(0, len(all_token_ids), 997), len(all_token_ids) - 1, 0]
    positions_df = create_small_dataframe(
        spark,
        [(pos,) for pos in [*valid_positions, -1, len(all_token_ids), None]],
        "position bigint",
    )
    assert sorted(
        map(tuple, lookup_tokens(positions_df, store_path).collect())
    ) == sorted((pos, all_token_ids[pos]) for pos in valid_positions)

    shards[0].write_bytes(shards[0].read_bytes()[:-8])
    with pytest.raises(PythonException, match="damaged"):
        read_token_store(spark, store_path).collect()


def test_stored_token_ids_checksums_match_reference_tokenizer(
    spark, library, small_dir
):
    expected, start = [], 0
    for row in (
        read_corpus_table(spark, small_dir, "documents").orderBy("doc_id").collect()
    ):
        ids = np.array([*encode_with_reference(library, row.text), 2], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(map(tuple, stored_token_ids(spark, small_dir).collect())) == expected
