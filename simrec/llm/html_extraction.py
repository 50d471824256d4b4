"""Extract the main text of web pages by classifying each text block with a decision tree.

The approach follows Kohlschütter, Fankhauser and Nejdl, "Boilerplate Detection using Shallow
Text Features" (2010). Word counts and link densities alone cannot distinguish a long comment from
a paragraph, so the tree also uses the block's position in the page. Pages are never shuffled.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simrec.llm.html_blocks import flatten
from simrec.llm.html_features import BlockFeatures, block_features
from simrec.llm.kernels.decision_tree import Tree, classify, fit_tree
from simrec.llm.texts import map_texts, to_utf8_bytes

_BLOCKS_SCHEMA = "array<struct<text string, features array<double>>>"


def extract_text_blocks(pages_df: DataFrame, *key_cols: str) -> DataFrame:
    """Return ``key_cols, block, text, features`` per visible block of ``html``, indexed from 0."""
    parsed_df = pages_df.select(
        *key_cols,
        map_texts(
            _blocks_with_feature_vectors, _BLOCKS_SCHEMA, to_utf8_bytes("html")
        ).alias("all"),
    )
    blocks_df = parsed_df.select(
        *key_cols, F.posexplode("all").alias("block", "content")
    )
    return blocks_df.select(*key_cols, "block", "content.*")


def label_blocks(examples_df: DataFrame) -> DataFrame:
    """Return ``features, is_main`` for each block of the pages with a non-null ``main_text``."""
    is_main = F.contains(
        F.format_string(" %s ", "main_text"), F.format_string(" %s ", "text")
    )
    blocks_df = extract_text_blocks(
        examples_df.filter(F.isnotnull("main_text")), "main_text"
    )
    return blocks_df.select("features", is_main.alias("is_main"))


def train_block_tree(
    labelled_df: DataFrame,
    max_samples: int = 100_000,
    max_depth: int = 10,
    min_leaf_size: int = 10,
) -> Tree:
    """Train the tree on at most ``max_samples`` rows of ``features, is_main``, sampled by hash.

    Rows with nulls are dropped. If no rows remain, the tree rejects every block.
    """
    valid_df = labelled_df.select("features", "is_main").dropna()
    rows = (
        valid_df.orderBy(F.xxhash64("features", "is_main")).limit(max_samples).collect()
    )
    features = np.array([row.features for row in rows]).reshape(
        -1, len(BlockFeatures._fields)
    )
    return fit_tree(
        features,
        np.array([row.is_main for row in rows], bool),
        max_depth,
        min_leaf_size,
    )


def extract_main_text(pages_df: DataFrame, tree: Tree) -> DataFrame:
    """Return ``page_id, url, text`` per page, joining the accepted blocks in order with spaces.

    Character references are decoded and whitespace is collapsed. The text is empty if the page is
    null, is empty or has no accepted blocks.
    """
    text = map_texts(
        partial(_extract_page_text, tree=tree), "string", to_utf8_bytes("html")
    )
    return pages_df.select("page_id", "url", text.alias("text"))


def _blocks_with_features(page: bytes) -> list[tuple[str, BlockFeatures]]:
    blocks, elements = flatten(page.decode("utf-8-sig"))
    return list(zip((block.text for block in blocks), block_features(blocks, elements)))


def _blocks_with_feature_vectors(page: bytes) -> list[tuple[str, list[float]]]:
    return [
        (text, list(map(float, features)))
        for text, features in _blocks_with_features(page)
    ]


def _extract_page_text(page: bytes, tree: Tree) -> str:
    blocks = _blocks_with_features(page)
    return " ".join(text for text, features in blocks if classify(tree, features))
