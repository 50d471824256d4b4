"""Training corpora: user histories or texts encoded as sentences of vocabulary indices."""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simrec.functions.lists import collect_in_order
from simrec.operators.histories import (
    MAX_SENTENCE_LENGTH,
    build_histories,
    split_runs_into_chunks,
)
from simrec.operators.joins import join_lookup


class Corpus:
    """A ``vocabulary`` (item, cnt, idx) and index-encoded ``sentences`` (owner, chunk, items).

    Out-of-vocabulary items are dropped, leaving no gaps, before sequences are split into sentences.
    Each sentence belongs to a single owner (a user or document).
    """

    def __init__(
        self,
        vocabulary: DataFrame,
        tokens: DataFrame,
        build_sentences: Callable[[DataFrame], DataFrame],
    ):
        self.vocabulary = vocabulary
        self._tokens = tokens
        self._line_up = build_sentences
        self._sentences, self._building = None, Lock()

    @property
    def sentences(self) -> DataFrame:
        """Built lazily and cached, so a vocabulary can be rejected before this expensive step."""
        with self._building:
            if self._sentences is None:
                indices = self.vocabulary.selectExpr("item", "int(idx) AS idx")
                self._sentences = self._line_up(
                    join_lookup(self._tokens, indices, ["item"])
                )
        return self._sentences


def build_history_corpus(
    events: DataFrame, vocabulary: DataFrame, sentence_length: int = MAX_SENTENCE_LENGTH
) -> Corpus:
    """Encode each user's events in time order."""

    def build_sentences(encoded: DataFrame) -> DataFrame:
        histories = build_histories(encoded, value="idx")
        return histories.sentences(sentence_length).withColumnRenamed(
            "user_id", "owner"
        )

    return Corpus(vocabulary, events, build_sentences)


def text_tokens(texts: DataFrame, key: str, words: Column) -> DataFrame:
    """Explode each text's ``words`` into (owner, pos, item), using ``key`` as the owner."""
    tokens = F.posexplode(words).alias("pos", "item")
    return texts.select(F.col(key).alias("owner"), tokens)


def build_text_corpus(
    tokens: DataFrame, vocabulary: DataFrame, sentence_length: int = MAX_SENTENCE_LENGTH
) -> Corpus:
    """Encode ``text_tokens`` output. Each text came from one row, so it safely fits in one again."""

    def build_sentences(encoded: DataFrame) -> DataFrame:
        items = collect_in_order("idx", "pos").alias("items")
        texts = encoded.groupBy("owner").agg(F.lit(0).alias("start"), items)
        return split_runs_into_chunks(texts, sentence_length).select(
            "owner", "chunk", "items"
        )

    return Corpus(vocabulary, tokens, build_sentences)
