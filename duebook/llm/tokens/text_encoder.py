"""Batch text encoding with the Hugging Face ``tokenizers`` library."""

from __future__ import annotations

import functools
import json
import re
import struct
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from duebook.llm.common.batches import (
    flatten_bytes,
    flatten_lists,
    map_distinct,
    releasing_memory,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

# A tokenizer pipeline that lowercases, removes whitespace and splits letters from punctuation.
# Its tokens never span word boundaries, so each distinct word only needs to be encoded once.
_PER_WORD_PIPELINE = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
_LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x41, 0x7B), *range(0xC0, 0x100)]))
)
# The pipeline splits a matching word into a lowercased stem and a punctuation suffix, regardless of context.
_PLAIN_WORD = f"^(?P<stem>[{_LATIN_LETTERS}]+)(?P<tail>[!#$%&*,.:;?]*)$"
_BRACKETED = re.compile(r"<\S+>")
_STEM_CACHE_SIZE = 400_000


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode_distinct(strings: pa.Array, encode: Callable[[str], bytes]) -> pa.Array:
    return map_distinct(
        strings,
        lambda distinct: pa.array(map(encode, distinct.to_pylist()), pa.binary()),
    )


class TextEncoder:
    """Batch encoder that exactly matches ``Tokenizer.encode(text, add_special_tokens=False)``.

    Truncation and padding are disabled.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self.is_wordwise = all(
            config[name] == expected for name, expected in _PER_WORD_PIPELINE.items()
        ) and all(
            _BRACKETED.fullmatch(token["content"]) for token in config["added_tokens"]
        )
        self._plain_ids = self._plain_encoder() if self.is_wordwise else None

    @releasing_memory
    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all ``texts`` as a flat array, along with the offsets that delimit each text."""
        if self.is_wordwise:
            words, word_offsets = flatten_lists(pc.ascii_split_whitespace(texts))
            id_bytes, offsets = flatten_bytes(map_distinct(words, self._encode_words))
            offsets = offsets[word_offsets]
        else:
            id_bytes, offsets = flatten_bytes(_encode_distinct(texts, self._any_ids))
        return id_bytes.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize

    def _any_ids(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _plain_encoder(self) -> Callable[[str], bytes]:
        """Build a cached stem and suffix encoder. Calling the model directly is much faster than the full pipeline."""
        tokenize = self._tokenizer.model.tokenize
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        byte_level_map = {
            ord(letter): pre_tokenize(letter)[0][0] for letter in _LATIN_LETTERS
        }

        @functools.lru_cache(_STEM_CACHE_SIZE)
        def encode_part(part: str) -> bytes:
            return _pack_ids(
                [
                    token.id
                    for token in tokenize(
                        part if part.isascii() else part.translate(byte_level_map)
                    )
                ]
            )

        return encode_part

    def _encode_words(self, words: pa.Array) -> pa.Array:
        stems, suffixes = pc.extract_regex(words, _PLAIN_WORD).flatten()
        encoded_parts = [
            _encode_distinct(parts, self._plain_ids)
            for parts in (pc.utf8_lower(stems), suffixes)
        ]
        fallback_ids = _encode_distinct(
            pc.if_else(stems.is_null(), words, None), self._any_ids
        )
        return pc.coalesce(
            pc.binary_join_element_wise(*encoded_parts, b""), fallback_ids
        )


@functools.lru_cache(1)
def text_encoder(definition: str) -> TextEncoder:
    """Return the encoder for a tokenizer's JSON ``definition``, cached across tasks in each Python worker."""
    return TextEncoder(definition)
