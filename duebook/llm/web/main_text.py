"""Extract the main text of a web page by classifying its text blocks with a decision tree.

Based on Kohlschuetter, Fankhauser and Nejdl (2010): boilerplate blocks have low word counts and high link density,
and tend to be adjacent to other boilerplate.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.common.batches import batched_udf
from duebook.llm.common.frames import text_or_empty
from duebook.llm.web.block_features import FEATURES, extract_block_features
from duebook.llm.web.blocks import Page
from duebook.llm.web.trees import Tree, fit_tree

_BLOCK_SEPARATOR = "\n\n"
_BATCH_BYTES = 2 * 2**20


def fit_block_tree(
    labelled_pages: Iterable[tuple[str, str]], max_depth: int = 10
) -> Tree:
    """Fit a block classifier on ``(html, main_text)`` pairs, where blank lines separate the main text's blocks.

    A block is labelled as content if it matches a main text block. With no training blocks, the tree keeps everything.
    """
    features, labels = [], []
    for html, main_text in labelled_pages:
        page, content_blocks = Page(html), {
            " ".join(block.split()) for block in main_text.split(_BLOCK_SEPARATOR)
        }
        features += extract_block_features(page)
        labels += [block.text in content_blocks for block in page.blocks]
    return (
        fit_tree(np.array(features, float), np.array(labels), max_depth)
        if labels
        else Tree(1.0)
    )


def train_block_tree(labelled_df: DataFrame, max_pages: int = 1000) -> Tree:
    """Run :func:`fit_block_tree` on up to ``max_pages`` rows with non-null ``html`` and ``main_text``."""
    pages = labelled_df.select("html", "main_text").dropna()
    return fit_block_tree(
        pages.orderBy(F.xxhash64("html", "main_text")).take(max_pages)
    )


def extract_page_texts(html_pages: Iterable[str], tree: Tree) -> list[str]:
    """Return the main text of each HTML page."""
    texts, features = [], []
    for page in map(Page, html_pages):
        texts.append([block.text for block in page.blocks])
        features += extract_block_features(page)
    is_content = iter(
        (
            tree.predict(np.array(features, float).reshape(-1, len(FEATURES))) >= 0.5
        ).tolist()
    )
    return [
        _BLOCK_SEPARATOR.join(itertools.compress(blocks, is_content))
        for blocks in texts
    ]


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """Add a ``text`` column with the blocks of the full ``html`` that ``tree`` classifies as content.

    Blocks are separated by blank lines. Character references are decoded, and whitespace within a block or a single
    ``<br>`` collapses to one space. Scripts, styles and hidden elements are always excluded. Null pages and pages
    with no main content produce an empty string. Does not trigger a shuffle.
    """

    def extract_batch(html_pages: pa.Array) -> pa.Array:
        return pa.array(extract_page_texts(html_pages.to_pylist(), tree), pa.string())

    extract_udf = batched_udf(pages.sparkSession, extract_batch, "string", _BATCH_BYTES)
    return pages.withColumn("text", extract_udf(text_or_empty("html")))
