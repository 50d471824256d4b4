import random

import numpy as np
import pytest

from simrec.operators import tiles
from simrec.operators.neighbors import find_nearest_neighbors, find_similar_pairs
from tests import brute_force
from tests.support import assert_rows_equal, get_executed_plan, create_df

VECTOR_SIZE = 4
SCHEMA = "item string, vector array<double>"
INVALID_VECTORS = {
    "null": None,
    "short": [1.0],
    "zero": [0.0] * VECTOR_SIZE,
    "nan": [float("nan"), 1.0, 1.0, 1.0],
    "hole": [None, 1.0, 1.0, 1.0],
}


@pytest.fixture(scope="module")
def vectors() -> dict:
    """Return vectors keyed by item: two thirds random, one third with the same direction."""
    rng = random.Random(3)
    random_vectors = {
        f"v{n}": [rng.gauss(0, 1) for _ in range(VECTOR_SIZE)] for n in range(80)
    }
    collinear_keys = ["", "ｚ", "🎲", *(f"🎲{n}" for n in range(37))]
    return random_vectors | {
        key: [scale, -scale, 0.0, 2.0 * scale]
        for scale, key in enumerate(collinear_keys, 1)
    }


@pytest.mark.parametrize("block_rows, count", [(1000, 10), (13, 10), (50, 500)])
def test_neighbors_match_brute_force_for_any_block_size(
    spark, vectors, block_rows, count
):
    vectors_df = create_df(spark, (vectors | INVALID_VECTORS).items(), SCHEMA)
    neighbors_df = find_nearest_neighbors(
        vectors_df, VECTOR_SIZE, count, block_rows=block_rows
    )
    assert_rows_equal(neighbors_df, brute_force.nearest(vectors, vectors, count))


def test_neighbors_are_restricted_to_same_group(spark, vectors):
    entries = list(vectors.items())
    groups = {"large": vectors, "small": dict(entries[:3]), "lone": dict(entries[:1])}
    rows = [
        (group, *entry)
        for group, members in groups.items()
        for entry in members.items()
    ]
    vectors_df = create_df(spark, rows, f"segment string, {SCHEMA}")
    expected = [
        (group, *row)
        for group, members in groups.items()
        for row in brute_force.nearest(members, members, 5)
    ]
    assert_rows_equal(
        find_nearest_neighbors(
            vectors_df, VECTOR_SIZE, 5, by=["segment"], block_rows=32
        ),
        expected,
    )


def test_external_queries_include_exact_matches(spark, vectors):
    queries = {1: vectors["v1"], 2: [1.0, 1.0, 1.0, 1.0]}
    queries_df = create_df(spark, queries.items(), "item int, vector array<double>")
    vectors_df = create_df(spark, vectors.items(), SCHEMA)
    neighbors_df = find_nearest_neighbors(
        vectors_df, VECTOR_SIZE, 3, queries=queries_df, differ_in=None
    )
    assert_rows_equal(neighbors_df, brute_force.nearest(queries, vectors, 3))


def test_neighbors_exclude_all_items_with_same_name(spark, vectors):
    names = {key: key[:1] if "🎲" in key else key for key in vectors}
    rows = [(*entry, names[entry[0]]) for entry in vectors.items()]
    vectors_df = create_df(spark, rows, f"{SCHEMA}, name string")
    expected = brute_force.nearest(
        vectors, vectors, 4, lambda a, b: names[a] != names[b]
    )
    assert_rows_equal(
        find_nearest_neighbors(
            vectors_df, VECTOR_SIZE, 4, differ_in="name", block_rows=50
        ),
        expected,
    )


@pytest.mark.parametrize("threshold", [-1.0, 0.8, 1.0])
def test_find_similar_pairs_returns_pairs_meeting_threshold(spark, vectors, threshold):
    expected = [
        (item, neighbor, cosine)
        for item, _, neighbor, cosine in brute_force.nearest(
            vectors, vectors, len(vectors)
        )
        if item < neighbor and round(cosine, 6) >= threshold
    ]
    vectors_df = create_df(spark, (vectors | INVALID_VECTORS).items(), SCHEMA)
    assert_rows_equal(find_similar_pairs(vectors_df, VECTOR_SIZE, threshold), expected)


def test_search_avoids_broadcast_and_cartesian_joins(spark, vectors):
    vectors_df = create_df(spark, vectors.items(), SCHEMA)
    plan = get_executed_plan(
        find_nearest_neighbors(vectors_df, VECTOR_SIZE, block_rows=9)
    )
    assert "Broadcast" not in plan and "Cartesian" not in plan


def test_tasks_process_queries_in_bounded_batches(
    spark, vectors, configure, monkeypatch
):
    def emit_batch_size(queries, candidates):
        yield np.zeros(1, int), np.zeros(1, int), np.array([float(len(queries.units))])

    monkeypatch.setattr(tiles, "PORTION_QUERIES", 10)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    vectors_df = create_df(spark, vectors.items(), SCHEMA)
    batch_size_rows = tiles.compare_in_tiles(
        emit_batch_size, vectors_df, None, VECTOR_SIZE
    ).collect()
    assert sum(row.cosine for row in batch_size_rows) == len(vectors)
    assert max(row.cosine for row in batch_size_rows) < 10 + 7
    assert_rows_equal(
        find_nearest_neighbors(vectors_df, VECTOR_SIZE),
        brute_force.nearest(vectors, vectors, 10),
    )
