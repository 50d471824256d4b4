"""Build a list for every package, with a content-based fallback for cold-start packages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simrec.operators.catalog import latest_descriptions, distinct_packages
from simrec.operators.embeddings import filter_usable_vectors
from simrec.operators.neighbors import DEFAULT_TOP_K, find_nearest_neighbors
from simrec.operators.published_lists import plain_lists
from simrec.plans.imported import description_vectors, read_usable_package_vectors
from simrec.runtime import checkpoint
from simrec.sources.schemas import IMPORTED_VECTOR_SIZE
from simrec.sources.warehouse import Warehouse


def build_fallback_lists(
    warehouse: Warehouse, day: int, list_length: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return (item, source, simitems) for every package in the catalog snapshot for ``day``.

    ``source`` is ``behavior`` if the package has a usable imported vector, else ``content`` if its
    latest description has a usable vector, else ``none``. The two vector types are never compared.
    """
    vector_size = IMPORTED_VECTOR_SIZE
    packages = checkpoint(distinct_packages(warehouse.snapshot("app_catalog", day)))
    behavior_vectors = read_usable_package_vectors(warehouse).join(packages, "item")
    latest = latest_descriptions(warehouse.table("app_descriptions"))
    descriptions = checkpoint(
        latest.withColumnRenamed("pak_id", "item").join(packages, "item")
    )
    content_vectors = description_vectors(warehouse, descriptions).join(
        descriptions, "doc_id"
    )
    content_vectors = filter_usable_vectors(
        checkpoint(content_vectors.select("item", "vector")), vector_size
    )

    def build_lists(
        source: str, queries: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        neighbors = find_nearest_neighbors(
            candidates, vector_size, list_length, queries=queries
        )
        lists = plain_lists(queries, neighbors)
        return lists.select(
            F.col("items").alias("item"), F.lit(source).alias("source"), "simitems"
        )

    cold_start_vectors = content_vectors.join(behavior_vectors, "item", "left_anti")
    combined_lists = build_lists(
        "behavior", behavior_vectors, behavior_vectors
    ).unionByName(build_lists("content", cold_start_vectors, content_vectors))
    return packages.join(combined_lists, "item", "left").fillna(
        {"source": "none", "simitems": ""}
    )
