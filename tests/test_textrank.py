from itertools import combinations, pairwise

import pytest

from simrec.operators.keywords import (
    KeywordSettings,
    select_top_words,
    extract_keywords,
    score_words,
)
from simrec.operators.link_weights import EdgeWeightMix
from simrec.operators.textrank import TextRankSettings, rank_graphs
from simrec.operators.word_graph import build_noun_documents, build_word_nodes
from tests import brute_force
from tests.support import assert_rows_equal, get_executed_plan, create_df

LINK_SCHEMA = "graph string, src string, dst string"


@pytest.fixture(scope="module")
def graphs() -> dict[str, list[tuple]]:
    """Return graphs that converge after different numbers of iterations, or not at all."""
    edges_by_graph = {
        "lone": [],
        "pair": ["ab"],
        "chain": list(pairwise("abcdef")),
        "kite": [*combinations("abcde", 2), "ef", "fg"],
    }
    return {
        name: [("a", None), *map(tuple, edges), *((dst, src) for src, dst in edges)]
        for name, edges in edges_by_graph.items()
    }


def build_links_and_expected_scores(spark, graphs: dict, settings: TextRankSettings):
    params = (settings.damping, settings.max_iterations, settings.tolerance)
    rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    scores = [
        (name, *row)
        for name in graphs
        for row in brute_force.compute_textrank(graphs[name], *params)
    ]
    return create_df(spark, rows, LINK_SCHEMA), scores


@pytest.mark.parametrize("batch_rows", ["1", "4", "10000"])
def test_scores_are_independent_of_arrow_batch_size(
    spark, configure, graphs, batch_rows
):
    replicated_graphs = {
        f"{name}{i}": edges for name, edges in graphs.items() for i in range(9)
    }
    edges_df, expected = build_links_and_expected_scores(
        spark, replicated_graphs, TextRankSettings()
    )
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    assert_rows_equal(rank_graphs(edges_df, "graph"), expected)


@pytest.mark.parametrize("task_links", [0, 5])
def test_graphs_exceeding_task_edge_limit_match_reference_scores(
    spark, graphs, task_links
):
    settings = TextRankSettings(damping=0.8, max_iterations=6, tolerance=0.06)
    edges_df, expected = build_links_and_expected_scores(spark, graphs, settings)
    assert {row[-1] for row in expected} == {2, 4, 6}
    assert_rows_equal(rank_graphs(edges_df, "graph", settings, task_links), expected)


def documents(spark, *texts: str):
    tagged_texts = [" ".join(f"{word}_NN" for word in text.split()) for text in texts]
    return build_noun_documents(
        create_df(spark, enumerate(tagged_texts), "doc_id long, pos_text string")
    )


def test_links_words_within_cooccurrence_window(spark):
    nodes_df = build_word_nodes(documents(spark, "a b a c d", "x x"), window=2)
    expected = [
        ("a", ["b", "c"]),
        ("b", ["a"]),
        ("c", ["a", "d"]),
        ("d", ["c"]),
        ("x", []),
    ]
    assert_rows_equal(nodes_df.selectExpr("word", "sort_array(links)"), expected)


def test_extracts_keyword_at_end_of_long_document(spark):
    text = " ".join(f"w{n}" for n in range(30_000)) + "".join(
        f" hub x{n}" for n in range(50)
    )
    assert extract_keywords(documents(spark, text), 1).first().word == "hub"


def test_score_words_shuffles_once(spark):
    assert (
        get_executed_plan(score_words(documents(spark, "a b c"))).count("Exchange") == 1
    )


def test_edge_weight_mix_normalizes_positive_coefficients():
    assert EdgeWeightMix(uniform=30, position=-5, idf=10).shares() == {
        "uniform": 0.75,
        "idf": 0.25,
    }
    with pytest.raises(ValueError, match="above zero"):
        EdgeWeightMix(uniform=-1)


def test_similarity_weights_require_word_vectors(spark):
    with pytest.raises(ValueError, match="word vectors"):
        score_words(
            documents(spark, "a b"), KeywordSettings(mix=EdgeWeightMix(similarity=1))
        )


@pytest.mark.parametrize("base", [0.5, 20_000.0])
def test_scores_are_compared_to_eight_decimals_at_any_magnitude(spark, base):
    scores = [(1, "a", base + 1e-8), (1, "b", base + 4e-8), (1, "c", base + 4.2e-8)]
    top_words_df = select_top_words(
        create_df(spark, scores, "graph int, word string, score double"), "graph", 3
    )
    assert_rows_equal(
        top_words_df.select("rank", "word"), [(1, "b"), (2, "c"), (3, "a")]
    )
