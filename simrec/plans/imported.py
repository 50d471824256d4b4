"""Jobs that use pretrained vectors imported from an external model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simrec.errors import require_choice
from simrec.functions.log_rules import SEGMENTS
from simrec.functions.vectors import is_well_formed
from simrec.operators.catalog import (
    category_members,
    segment_members,
    with_min_app_name,
)
from simrec.operators.embeddings import filter_usable_vectors
from simrec.operators.joins import join_lookup
from simrec.operators.keywords import build_content_vectors, extract_keywords
from simrec.operators.neighbors import DEFAULT_TOP_K, find_nearest_neighbors
from simrec.operators.published_lists import plain_lists, scored_lists
from simrec.operators.ranking import with_row_index
from simrec.operators.word_graph import build_noun_documents
from simrec.sinks.day_table import (
    PLAIN_LAYOUT,
    SCORED_LAYOUT,
    DayPartitionedTable,
    Output,
)
from simrec.sources.schemas import IMPORTED_VECTOR_SIZE
from simrec.sources.warehouse import Warehouse


def read_usable_package_vectors(warehouse: Warehouse) -> DataFrame:
    """Read (item, vector) for packages with a usable imported vector."""
    return filter_usable_vectors(
        warehouse.vectors("package_vectors"), IMPORTED_VECTOR_SIZE
    )


def read_well_formed_word_vectors(warehouse: Warehouse) -> DataFrame:
    """Read (item, vector) for words with a well-formed imported vector, including zero vectors."""
    word_vectors = warehouse.vectors("word_vectors")
    return word_vectors.filter(is_well_formed(F.col("vector"), IMPORTED_VECTOR_SIZE))


def package_neighbors(
    warehouse: Warehouse, list_length: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return nearest neighbors (item, rank, neighbor, cosine) over all imported package vectors."""
    vectors = warehouse.vectors("package_vectors")
    return find_nearest_neighbors(vectors, IMPORTED_VECTOR_SIZE, list_length)


def category_vectors(warehouse: Warehouse, day: int) -> DataFrame:
    """Return usable vectors as (item, app_category_id, vector), one per package and category."""
    members = category_members(warehouse.snapshot("app_catalog", day))
    return members.join(read_usable_package_vectors(warehouse), "item")


def segment_vectors(warehouse: Warehouse, day: int) -> DataFrame:
    """Return all imported vectors as (item, segment, vector), one per package and segment."""
    members = segment_members(warehouse.snapshot("app_catalog", day))
    return members.join(warehouse.vectors("package_vectors"), "item")


def segment_neighbors(warehouse: Warehouse, day: int) -> DataFrame:
    """Return (segment, item, rank, neighbor, cosine), searching apps and games separately."""
    return find_nearest_neighbors(
        segment_vectors(warehouse, day), IMPORTED_VECTOR_SIZE, by=["segment"]
    )


def segment_lists(
    warehouse: Warehouse,
    day: int,
    segments: Sequence[str] = SEGMENTS,
    list_length: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return (segment, items, simitems); packages with an unusable vector get an empty list."""
    for segment in segments:
        require_choice("segment", segment, SEGMENTS)
    members = segment_vectors(warehouse, day).filter(F.col("segment").isin(*segments))
    neighbors = find_nearest_neighbors(
        members, IMPORTED_VECTOR_SIZE, list_length, by=["segment"]
    )
    return plain_lists(members, neighbors, ["segment"])


def description_vectors(warehouse: Warehouse, descriptions: DataFrame) -> DataFrame:
    """Sum the imported vectors of each description's keywords; return (doc_id, used, vector)."""
    keywords = extract_keywords(build_noun_documents(descriptions))
    word_vectors = warehouse.vectors("word_vectors")
    return build_content_vectors(
        descriptions, keywords, word_vectors, IMPORTED_VECTOR_SIZE
    )


def publish_scored(
    warehouse: Warehouse, day: int, output: Output, list_length: int = DEFAULT_TOP_K
) -> DataFrame:
    """Publish a scored list per imported vector, with IDs in package order; return the table."""
    table = DayPartitionedTable(warehouse.spark, output, SCORED_LAYOUT)
    neighbors = package_neighbors(warehouse, list_length)
    packages = warehouse.vectors("package_vectors").selectExpr("item", "item AS name")
    table.publish(
        scored_lists(with_row_index(packages, ["item"], "id"), neighbors), day
    )
    return table.read()


def export_named_lists(
    warehouse: Warehouse, day: int, output: Output, list_length: int = DEFAULT_TOP_K
) -> DayPartitionedTable:
    """Publish scored lists of app names for every package that has a name on ``day``.

    Packages with the same name are excluded from each other's lists. Use the returned table's
    ``hive_statements`` to register it for consumers outside Spark.
    """
    table = DayPartitionedTable(warehouse.spark, output, SCORED_LAYOUT)
    catalog = warehouse.snapshot("app_catalog", day)
    named_vectors = with_min_app_name(warehouse.table("package_vectors"), catalog)
    packages = named_vectors.filter("app_name IS NOT NULL").toDF(
        "item", "vector", "name"
    )
    packages = with_row_index(packages, ["item"], "id")
    neighbors = find_nearest_neighbors(
        packages, IMPORTED_VECTOR_SIZE, list_length, differ_in="name"
    )
    named_neighbors = join_lookup(
        neighbors, packages.selectExpr("item AS neighbor", "name"), ["neighbor"]
    )
    table.publish(
        scored_lists(packages, named_neighbors.withColumn("neighbor", F.col("name"))),
        day,
    )
    return table


def publish_segments(
    warehouse: Warehouse,
    day: int,
    output: Output,
    layout: dict[str, str] = PLAIN_LAYOUT,
    segments: Sequence[str] = SEGMENTS,
    list_length: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Overwrite the ``day`` partition with the plain lists for ``segments``; return the table."""
    table = DayPartitionedTable(warehouse.spark, output, layout)
    table.publish(segment_lists(warehouse, day, segments, list_length), day)
    return table.read()
