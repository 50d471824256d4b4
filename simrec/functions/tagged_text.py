"""Parsing of part-of-speech tagged text made of space-separated ``word_TAG`` tokens.

A well-formed token is a word, one underscore and a tag, ignoring trailing underscores.
U+0020 is the only delimiter. Each function makes one linear regex pass over the text.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# POS tags for singular and plural common nouns, and for sentence-ending punctuation.
NOUN_TAGS = ("NN", "NNS")
SENTENCE_END_TAG = "SENT"

_RAW_TOKEN_PATTERN = "[^ ]+"


def _token_pattern(tags: Sequence[str] | None) -> str:
    tag_pattern = "[^ _]++" if tags is None else "|".join(map(re.escape, tags))
    return f" ([^ _]++)_(?:{tag_pattern})_*+(?![^ ])"


def _prepend_space(text: Column) -> Column:
    """Prepend a space so that every token is preceded by one. Null is treated as empty."""
    return F.concat_ws("", F.lit(" "), text)


def pieces(text: Column) -> Column:
    """Split text on spaces into non-empty raw tokens. Null yields an empty array."""
    return F.regexp_extract_all(_prepend_space(text), F.lit(_RAW_TOKEN_PATTERN), 0)


def words(text: Column, tags: Sequence[str] | None = None) -> Column:
    """Extract the words of well-formed tokens in order, optionally filtered by ``tags``."""
    return F.regexp_extract_all(_prepend_space(text), F.lit(_token_pattern(tags)), 1)


def nouns(text: Column) -> Column:
    """Extract the common nouns in order."""
    return words(text, NOUN_TAGS)


def nouns_by_sentence(text: Column) -> Column:
    """Extract one array of common nouns per sentence."""
    return F.transform(
        F.split(_prepend_space(text), _token_pattern([SENTENCE_END_TAG])), nouns
    )
