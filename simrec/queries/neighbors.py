"""Cosine similarity search over the imported vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simrec.functions import tagged_text
from simrec.operators.approximate import approximate_neighbors, approximate_pairs
from simrec.operators.embeddings import mean_vectors
from simrec.operators.neighbors import find_nearest_neighbors, find_similar_pairs
from simrec.operators.vocabulary import count_items
from simrec.plans import imported
from simrec.plans.cold_start import build_fallback_lists
from simrec.queries.standard import DAY, read_all_installs
from simrec.runtime import checkpoint
from simrec.sources.schemas import IMPORTED_VECTOR_SIZE
from simrec.sources.warehouse import Warehouse

POPULAR_PACKAGES = 100
SIMILAR_COSINE = 0.8


def cosine_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbors of each package."""
    neighbors = imported.package_neighbors(Warehouse(spark, data_dir))
    return neighbors.withColumnRenamed("item", "pak_id")


def cosine_neighbors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbors of each package within its segment (app or game)."""
    neighbors = imported.segment_neighbors(Warehouse(spark, data_dir), DAY)
    return neighbors.withColumnRenamed("item", "pak_id")


def neighbors_of_popular_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbors of the 100 most installed packages with usable vectors."""
    vectors = imported.read_usable_package_vectors(Warehouse(spark, data_dir))
    vectors_with_counts = count_items(read_all_installs(spark, data_dir)).join(
        vectors, "item"
    )
    popular = checkpoint(
        vectors_with_counts.orderBy(F.desc("cnt"), "item").limit(POPULAR_PACKAGES)
    )
    neighbors = find_nearest_neighbors(vectors, IMPORTED_VECTOR_SIZE, queries=popular)
    return neighbors.join(popular, "item").selectExpr(
        "item AS pak_id", "rank", "neighbor", "cosine", "cnt AS installs"
    )


def nearest_to_category_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 packages nearest to each category centroid, including non-members."""
    warehouse = Warehouse(spark, data_dir)
    members = checkpoint(imported.category_vectors(warehouse, DAY))
    centroids = mean_vectors(members, "app_category_id", IMPORTED_VECTOR_SIZE)
    neighbors = find_nearest_neighbors(
        warehouse.vectors("package_vectors"),
        IMPORTED_VECTOR_SIZE,
        queries=centroids.selectExpr(
            "app_category_id AS item", "vector_mean AS vector"
        ),
        differ_in=None,
    ).toDF("app_category_id", "rank", "pak_id", "cosine")
    membership = members.selectExpr(
        "app_category_id", "item AS pak_id", "true AS is_member"
    )
    flagged = neighbors.join(membership, ["app_category_id", "pak_id"], "left").fillna(
        False
    )
    return flagged.select(*neighbors.columns, "is_member")


def word_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest words to each app name token, for search query expansion."""
    warehouse = Warehouse(spark, data_dir)
    vectors = warehouse.vectors("word_vectors")
    token_column = F.explode(tagged_text.pieces(F.col("app_name"))).alias("item")
    name_tokens = warehouse.snapshot("app_catalog", DAY).select(token_column).distinct()
    queries = vectors.join(name_tokens, "item")
    synonyms = find_nearest_neighbors(vectors, IMPORTED_VECTOR_SIZE, queries=queries)
    return synonyms.toDF("word", "rank", "synonym", "cosine")


def similar_pairs_above_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all package pairs with a cosine similarity of at least 0.8."""
    vectors = Warehouse(spark, data_dir).vectors("package_vectors")
    pairs = find_similar_pairs(vectors, IMPORTED_VECTOR_SIZE, SIMILAR_COSINE)
    return pairs.toDF("pak_a", "pak_b", "cosine")


def cold_start_fallback_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List neighbors for each catalog package by its vector, falling back to its description."""
    neighbor_lists = build_fallback_lists(Warehouse(spark, data_dir), DAY)
    return neighbor_lists.withColumnRenamed("item", "pak_id")


def approx_cosine_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each package's 10 approximate nearest neighbors, avoiding an all-pairs comparison."""
    vectors = Warehouse(spark, data_dir).vectors("package_vectors")
    return approximate_neighbors(vectors, IMPORTED_VECTOR_SIZE).withColumnRenamed(
        "item", "pak_id"
    )


def approx_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find package pairs with a cosine similarity of at least 0.8 using approximate search.

    Avoids an all-pairs comparison but may miss a few pairs.
    """
    vectors = Warehouse(spark, data_dir).vectors("package_vectors")
    pairs = approximate_pairs(vectors, IMPORTED_VECTOR_SIZE, SIMILAR_COSINE)
    return pairs.toDF("pak_a", "pak_b", "cosine")
