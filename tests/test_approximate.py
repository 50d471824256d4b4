from collections import Counter

import numpy as np
import pytest

from simrec.operators import cell_index
from simrec.operators.approximate import approximate_neighbors, approximate_pairs
from simrec.queries import neighbors, neighbors_sql
from tests.support import create_df, run_sql


@pytest.fixture(autouse=True)
def small_regions(monkeypatch):
    monkeypatch.setattr(cell_index, "MAX_BLOCK_ROWS", 400)


def generate_unit_vectors(distribution: str) -> np.ndarray:
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1500, 16))
    if distribution == "clustered":
        vectors = 0.5 * vectors + rng.choice(vectors[:60], len(vectors))
    if distribution == "copies":
        vectors[::3] = vectors[0]
        vectors[1:34:3] = vectors[1]
        vectors[2:300:3] = vectors[2] + 1e-9 * vectors[2:300:3]
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def create_vector_df(spark, vectors: np.ndarray):
    return create_df(
        spark, enumerate(vectors.tolist()), "item int, vector array<double>"
    )


@pytest.mark.parametrize("shape", ["uniform", "clustered", "copies"])
def test_returns_k_neighbors_per_item_with_high_recall(spark, shape):
    vectors = generate_unit_vectors(shape)
    cosines = vectors @ vectors.T - 3 * np.eye(len(vectors))
    tenth_best = np.sort(cosines, axis=1)[:, -10]
    neighbors_pdf = approximate_neighbors(
        create_vector_df(spark, vectors), 16
    ).toPandas()

    assert len(neighbors_pdf) == 10 * len(vectors)
    assert neighbors_pdf.groupby("item")["neighbor"].nunique().tolist() == [10] * len(
        vectors
    )
    np.testing.assert_allclose(
        neighbors_pdf["cosine"],
        cosines[neighbors_pdf["item"], neighbors_pdf["neighbor"]],
    )
    assert (
        np.mean(neighbors_pdf["cosine"] >= tenth_best[neighbors_pdf["item"]] - 1e-6)
        >= 0.93
    )


@pytest.mark.parametrize("shape", ["uniform", "clustered", "copies"])
def test_pairs_have_high_recall_and_no_false_positives(spark, shape):
    vectors = generate_unit_vectors(shape)
    cosines = np.triu(vectors @ vectors.T, 1).round(6)
    pairs_pdf = approximate_pairs(create_vector_df(spark, vectors), 16, 0.8).toPandas()
    approx_pairs = set(zip(pairs_pdf["item"], pairs_pdf["neighbor"]))
    exact_pairs, duplicate_pairs = (
        {*map(tuple, np.argwhere(cosines >= threshold))} for threshold in (0.8, 1.0)
    )

    assert len(approx_pairs) == len(pairs_pdf)
    assert duplicate_pairs <= approx_pairs <= exact_pairs
    assert len(approx_pairs - duplicate_pairs) >= 0.9 * len(
        exact_pairs - duplicate_pairs
    )


def test_regions_colocate_nearby_cells_to_limit_query_fanout(spark):
    rng = np.random.default_rng(6)
    vectors = rng.choice(rng.normal(size=(12, 16)), 6000) + rng.normal(
        0, 0.3, (6000, 16)
    )
    index = cell_index.CellIndex(create_vector_df(spark, vectors), 16, seed=1)
    assert index.regions.max() >= 15
    assert index.visits(depth=8).count() <= 3 * len(vectors)


def test_calibration_sample_size_grows_with_target_recall():
    sizes = [cell_index.calibration_sample_size(recall) for recall in (0.5, 0.95, 0.99)]
    assert sizes == pytest.approx([64, 1216, 6336], abs=1)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_approximate_queries_have_high_recall_against_exact_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_rows = run_sql(
        data_dir, f"{neighbors_sql.COSINE_NEIGHBORS} ORDER BY rank"
    ).fetchall()
    min_cosine_by_item = {item: cosine for item, _, _, cosine in exact_rows}
    approx_rows = neighbors.approx_cosine_neighbors(spark, data_dir).collect()
    assert Counter(row[:2] for row in approx_rows) == Counter(
        row[:2] for row in exact_rows
    )
    assert sum(
        row.cosine >= min_cosine_by_item[row.pak_id] - 1e-6 for row in approx_rows
    ) >= 0.9 * len(exact_rows)

    exact_pairs = run_sql(
        data_dir, neighbors_sql.SIMILAR_PAIRS_ABOVE_THRESHOLD
    ).fetchall()
    approx_pairs = {
        row[:2] for row in neighbors.approx_similar_pairs(spark, data_dir).collect()
    }
    assert approx_pairs <= {row[:2] for row in exact_pairs}
    assert len(approx_pairs) >= 0.9 * len(exact_pairs)
