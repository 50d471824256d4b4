"""Validation and vector arithmetic queries for the imported package vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simrec.functions.vectors import is_usable, unit
from simrec.operators import embeddings
from simrec.operators.catalog import distinct_packages
from simrec.operators.cooccurrence import count_steps
from simrec.operators.joins import join_lookup
from simrec.plans.imported import category_vectors, read_usable_package_vectors
from simrec.queries.standard import DAY, read_all_installs
from simrec.sources.schemas import IMPORTED_VECTOR_SIZE
from simrec.sources.warehouse import Warehouse


def vector_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's validation status, component sum, squared norm and L2 norm."""
    vectors = Warehouse(spark, data_dir).vectors("package_vectors")
    summaries = embeddings.summarize_vectors(vectors, IMPORTED_VECTOR_SIZE)
    return summaries.withColumnRenamed("item", "pak_id")


def unit_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each vector to unit length, returning null for unusable vectors."""
    packages = Warehouse(spark, data_dir).table("package_vectors")
    vector = F.col("vector")
    normalized = F.when(is_usable(vector, IMPORTED_VECTOR_SIZE), unit(vector))
    return packages.select("pak_id", normalized.alias("unit"))


def catalog_vector_lookup(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Look up each catalog package's vector, failing on a missing vector if ``strict`` is set."""
    warehouse = Warehouse(spark, data_dir)
    packages = distinct_packages(warehouse.snapshot("app_catalog", DAY))
    vectors = warehouse.vectors("package_vectors")
    catalog_vectors = embeddings.look_up_vectors(packages, vectors, strict=strict)
    return catalog_vectors.withColumnRenamed("item", "pak_id")


def successive_install_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition counts and vector similarity for consecutively installed packages."""
    vectors = Warehouse(spark, data_dir).vectors("package_vectors")
    transitions = count_steps(read_all_installs(spark, data_dir)).toDF(
        "pak_id", "next_pak_id", "steps"
    )
    return embeddings.score_pairs(
        transitions, "pak_id", "next_pak_id", vectors, IMPORTED_VECTOR_SIZE
    )


def device_mean_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum and mean of the installed packages' vectors for each device."""
    vectors = read_usable_package_vectors(Warehouse(spark, data_dir))
    installs = read_all_installs(spark, data_dir).withColumnRenamed("user_id", "imei")
    install_vectors = join_lookup(installs, vectors, ["item"])
    return embeddings.mean_vectors(install_vectors, "imei", IMPORTED_VECTOR_SIZE)


def category_centered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Center each package vector on its category mean; outliers may be miscategorized."""
    members = category_vectors(Warehouse(spark, data_dir), DAY)
    centered = embeddings.center_vectors(
        members, "app_category_id", IMPORTED_VECTOR_SIZE
    )
    return centered.selectExpr(
        "app_category_id", "item AS pak_id", "centered", "distance"
    )
