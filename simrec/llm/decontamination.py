"""Detection and removal of benchmark contamination in training documents.

Benchmark items are compiled into a suffix automaton that is shipped to the executors, so documents
are scanned without a shuffle. Words are runs of ASCII letters, digits and non-ASCII characters,
with A-Z lowercased, so that differences in case and punctuation do not prevent a match.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simrec.errors import require_positive
from simrec.llm.kernels.suffix_automaton import SuffixAutomaton
from simrec.llm.texts import map_texts, to_utf8_bytes, replace_text
from simrec.runtime import stage, unique_name

WORD_PATTERN = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_NORMALIZATION_TABLE = bytes(
    byte if WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

_CONTAMINATION_SCHEMA = """struct<
    n_words long, n_hit long, longest_match long, item_ids array<string>,
    spans array<struct<start long, end long>>, cleaned string>"""


@dataclass(frozen=True)
class DecontaminationSettings:
    """Matching thresholds and size limits for benchmark decontamination.

    A match must span at least ``window_words`` words or an entire shorter benchmark item.
    A document is dropped if its fraction of matched words exceeds ``max_coverage``; zero drops
    every contaminated document. Each automaton indexes about ``automaton_bytes`` of item text.
    Larger benchmarks take multiple passes over the documents and produce the same result.
    """

    window_words: int = 10
    max_coverage: float = 0.2
    automaton_bytes: int = 2 << 20

    def __post_init__(self) -> None:
        require_positive(
            window_words=self.window_words, automaton_bytes=self.automaton_bytes
        )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, longest_match, item_ids, spans, cleaned`` for every row.

    ``spans`` are end-exclusive word index ranges of the matches. ``cleaned`` is the text with those
    spans removed, or null if there are none. ``item_ids`` are sorted as strings.
    Null document or item text has no words. Rows of ``benchmark`` (``item_id, text``) that share an
    id count as one item. Items with a null id are matched but omitted from ``item_ids``.
    """
    scanned, result_col = _scan_documents(
        documents.select("doc_id", "text"), benchmark, settings
    )
    return scanned.select("doc_id", f"{result_col}.*")


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Remove all matched spans and drop documents that exceed the coverage threshold.

    Documents without a match, including null and empty ones, are unchanged. Matching runs only on
    the original text, so words that become adjacent after a removal are not rescanned.
    """
    scanned, result_col = _scan_documents(documents, benchmark, settings)
    result = F.col(result_col)
    filtered = scanned.filter(
        result["n_hit"] <= settings.max_coverage * result["n_words"]
    )
    return replace_text(filtered, result["cleaned"]).drop(result_col)


def _scan_documents(
    documents: DataFrame, benchmark: DataFrame, settings: DecontaminationSettings
) -> tuple[DataFrame, str]:
    """Add a column of scan results and return the DataFrame and that column's name."""
    result_col = unique_name("found")
    scanned = documents.withColumn(result_col, F.lit(None).cast(_CONTAMINATION_SCHEMA))
    for index, automaton in enumerate(_build_automata(benchmark, settings)):
        previous_df = stage(scanned) if index else scanned
        result = map_texts(
            partial(_scan_text, automaton),
            _CONTAMINATION_SCHEMA,
            to_utf8_bytes(),
            F.col(result_col),
        )
        scanned = previous_df.withColumn(result_col, result)
    return scanned, result_col


def _build_automata(
    benchmark: DataFrame, settings: DecontaminationSettings
) -> Iterator[SuffixAutomaton]:
    items = benchmark.select(
        F.col("item_id").cast("string"), to_utf8_bytes().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_shards = total_bytes // settings.automaton_bytes + 1
    for shard in range(num_shards):
        rows = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
        ).collect()
        tokenized = [(item_id, _words(bytes(text))) for item_id, text in rows]
        yield SuffixAutomaton(tokenized, settings.window_words)


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _scan_text(automaton: SuffixAutomaton, text: bytes, earlier: dict | None) -> tuple:
    """Scan a text with one automaton and merge the matches with those from earlier passes."""
    words, earlier = _words(text), earlier or {}
    longest_match = earlier.get("longest_match", 0)
    match_spans = [(span["start"], span["end"]) for span in earlier.get("spans", ())]
    windows = set()
    for end, state, length in automaton.matches(words, automaton.shortest):
        for window_state, size in automaton.windows(state, length):
            windows.add((window_state, size))
            match_spans.append((end - size, end))
            longest_match = max(
                longest_match, length if size == automaton.window_words else size
            )
    item_ids = set(earlier.get("item_ids", ()))
    item_ids.update(
        *(automaton.owners[window_state][size] for window_state, size in windows)
    )
    spans = _merge_spans(match_spans)
    num_matched_words = sum(end - start for start, end in spans)
    cleaned = _remove_spans(text.decode(), spans) if spans else None
    return (
        len(words),
        num_matched_words,
        longest_match,
        sorted(item_ids - {None}),
        spans,
        cleaned,
    )


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: str, spans: list[tuple[int, int]]) -> str:
    word_offsets = [match.span() for match in WORD_PATTERN.finditer(text)]
    starts = [0, *(word_offsets[end - 1][1] for _, end in spans)]
    ends = [*(word_offsets[start][0] for start, _ in spans), len(text)]
    return "".join(text[start:end] for start, end in zip(starts, ends))
