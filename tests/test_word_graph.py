import pytest

from simrec.operators.word_graph import CHUNK_WORDS, build_word_nodes
from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, sentences array<array<string>>, title array<string>"


@pytest.mark.parametrize("window", [1, 2, 5])
def test_links_words_across_chunk_boundaries_in_long_sentences(spark, window):
    sentence_lengths = [0, 1, CHUNK_WORDS, CHUNK_WORDS + 1, 2 * CHUNK_WORDS + 7]
    rows = [
        (length, [[], [f"w{i}" for i in range(length)]], ["a", "b"])
        for length in sentence_lengths
    ]
    expected = {}
    for length in sentence_lengths:
        expected |= {(length, "a"): ["b"], (length, "b"): ["a"]}
        for i in range(length):
            window_indices = range(max(i - window + 1, 0), min(i + window, length))
            expected[length, f"w{i}"] = sorted(
                f"w{j}" for j in window_indices if j != i
            )
    nodes = build_word_nodes(create_df(spark, rows, DOCUMENT_SCHEMA), window).collect()
    assert {(node.doc_id, node.word): sorted(node.links) for node in nodes} == expected
    assert len(nodes) == len(expected)
