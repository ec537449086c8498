"""Small test corpora. All texts, addresses and pages are synthetic."""

from __future__ import annotations

import random

from duebook.cluster.workspace import create_small_dataframe

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "12345 !!! ---",
    "a",
    "  Two  spaces,\ttab\nand\r\nlines.  ",
    "It's Ünïcödé: ÀÉÎ straße, 中文文本 😀 é J̌ İ K ΟΔΟΣ x y\x00z",
    "<|endoftext|> <s> </s> <unk> end.<|startoftext|>",
    "x" * 5000,
]


def make_documents(spark, texts, ids=None, langs=None, sources=None):
    """Build a documents DataFrame from ``texts``, numbered from 0 unless ``ids`` is given."""
    ids = range(len(texts)) if ids is None else ids
    rows = zip(
        ids,
        texts,
        langs or ["en"] * len(texts),
        sources or ["web"] * len(texts),
        strict=True,
    )
    return create_small_dataframe(
        spark, [(*row, row[1] and len(row[1]) or None) for row in rows], DOCUMENT_SCHEMA
    )


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate random words, so that texts with different seeds share no shingles."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, by brute force."""
    roots = {node: node for node in nodes}
    for left, right in edges:
        low, high = sorted((roots[left], roots[right]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def collect_by_id(df, id_column: str = "doc_id") -> dict:
    return {row[id_column]: row for row in df.collect()}
