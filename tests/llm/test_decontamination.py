import random
import re
from collections import Counter, defaultdict

import pytest

from simrec.llm.decontamination import (
    DecontaminationSettings,
    decontaminate,
    find_contamination,
)
from simrec.llm.kernels.suffix_automaton import SuffixAutomaton
from tests.llm.support import count_rows_by, documents, generate_edge_case_texts, prose
from tests.support import create_df

ITEM_SCHEMA = "item_id long, text string"


def tokenize_words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force_decontaminate(texts, items) -> Counter:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    expected = Counter()
    for doc_id, text in texts:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        expected[
            doc_id,
            len(words),
            len(hit_positions),
            tuple(sorted(map(str, matched_ids - {None}))),
        ] += 1
    return expected


def test_automaton_tracks_longest_match():
    rng = random.Random(0)
    for _ in range(200):
        items = ["".join(rng.choices("ab", k=rng.randint(0, 12))) for _ in range(4)]
        text = "".join(rng.choices("aaabbbc", k=40))
        automaton = SuffixAutomaton(list(enumerate(map(list, items))), 5)
        match_lengths = {end: length for end, _, length in automaton.matches(text, 1)}
        for end in range(1, 41):
            start = next(
                n for n in range(end + 1) if any(text[n:end] in item for item in items)
            )
            assert match_lengths.get(end, 0) == end - start


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 700])
def test_find_contamination_matches_brute_force(spark, automaton_bytes):
    items = [(n, prose(n, 6 + n % 14, vocabulary=2)) for n in range(25)]
    items += [
        (100, None),
        (101, "?!"),
        (102, "ONE"),
        (102, "cÖde"),
        (None, prose("negative", 12)),
    ]
    items += [(103, prose("repeated", 30).upper().replace(" ", ", "))] * 2
    texts = generate_edge_case_texts() + [
        (n, prose(-n, n, vocabulary=2)) for n in range(120)
    ]
    settings = DecontaminationSettings(automaton_bytes=automaton_bytes)
    benchmark = create_df(spark, items, ITEM_SCHEMA)
    rows = find_contamination(documents(spark, texts), benchmark, settings).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids)) for row in rows
    )
    assert actual == brute_force_decontaminate(texts, items)


def test_removes_spans_and_drops_mostly_contaminated_documents(spark):
    item = prose("item", 15)
    clean_text = prose("own", 100)
    df = documents(
        spark,
        generate_edge_case_texts()
        + [(1, f"é {clean_text} ({item.upper()}) end"), (2, f"{item} x")],
    )
    cleaned = decontaminate(df, create_df(spark, [(1, item)], ITEM_SCHEMA))
    assert cleaned.dtypes == df.dtypes
    expected = generate_edge_case_texts() + [(1, f"é {clean_text} () end")]
    assert count_rows_by(cleaned) == count_rows_by(documents(spark, expected))


def test_reports_spans_and_longest_match(spark):
    item = prose("item", 25)
    df = documents(spark, [(1, f"a b {item} c {prose('item', 12)}")])
    result = find_contamination(df, create_df(spark, [(1, item)], ITEM_SCHEMA)).first()
    assert (
        list(map(tuple, result.spans)) == [(2, 27), (28, 40)]
        and result.longest_match == 25
    )


def test_empty_tables(spark):
    empty_benchmark = create_df(spark, [], ITEM_SCHEMA)
    assert find_contamination(
        documents(spark, []), create_df(spark, [(1, "a")], ITEM_SCHEMA)
    ).isEmpty()
    assert find_contamination(documents(spark, [(1, "a b")]), empty_benchmark).first()[
        :3
    ] == (1, 2, 0)
