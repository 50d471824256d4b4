import pytest
from pyspark.sql import functions as F

from simrec.functions import vectors
from simrec.functions.lists import format_neighbors, format_scored_neighbors
from simrec.operators.embeddings import look_up_vectors
from tests.support import assert_rows_equal, create_df


def test_vector_arithmetic(spark):
    rows = [([3.0, 4.0], [-4.0, 0.0]), ([0.0, 0.0], [1.0, 1.0]), (None, [1.0, 1.0])]
    a, b = F.col("a"), F.col("b")
    result_df = create_df(spark, rows, "a array<float>, b array<double>").select(
        vectors.dot(a, b),
        vectors.norm(a),
        vectors.cosine(a, b),
        vectors.unit(a),
        vectors.add_scaled(b, -2.0, a),
    )
    expected = [
        (-12.0, 5.0, -0.6, [0.6, 0.8], [-10.0, -8.0]),
        (0.0, 0.0, None, None, [1.0, 1.0]),
        (None, None, None, None, None),
    ]
    assert_rows_equal(result_df, expected)


def test_normalizing_float32_extremes_does_not_overflow_or_underflow(spark):
    vectors_df = create_df(
        spark, [([2.0**120, 0.0],), ([2.0**-140, 0.0],)], "v array<float>"
    )
    assert_rows_equal(vectors_df.select(vectors.unit(F.col("v"))), [([1.0, 0.0],)] * 2)


def test_formats_neighbor_lists_as_strings(spark):
    neighbors = [("a", 1.0000000000000002), ("", 0.25), ("c", -1e-9), ("d", -0.0000016)]
    schema = "list array<struct<neighbor:string,cosine:double>>"
    neighbors_df = create_df(spark, [(neighbors,), ([],), (None,)], schema)
    formatted_df = neighbors_df.select(
        format_neighbors(F.col("list")), format_scored_neighbors(F.col("list"))
    )
    expected_with_scores = "a:1.000000, :0.250000, c:0.000000, d:-0.000002, "
    assert_rows_equal(
        formatted_df, [("a,,c,d", expected_with_scores), ("", ""), ("", "")]
    )


def test_strict_lookup_reports_unknown_item(spark):
    vectors_df = create_df(spark, [("a", None)], "item string, vector array<float>")
    assert_rows_equal(
        look_up_vectors(vectors_df.select("item"), vectors_df, strict=True),
        [("a", True, None)],
    )
    with pytest.raises(KeyError, match="stranger"):
        look_up_vectors(
            create_df(spark, [("a",), ("stranger",)], "item string"),
            vectors_df,
            strict=True,
        )
