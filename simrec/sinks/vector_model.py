"""Save and load vectors in the directory format used by Spark MLlib's ``Word2VecModel``."""

import json
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simrec import files
from simrec.errors import ModelFormatError
from simrec.functions.vectors import component_sum, dot, is_well_formed

# Required metadata values and data schema of a saved model.
MODEL_CLASS = "org.apache.spark.mllib.feature.Word2VecModel"
FORMAT_VERSION = "1.0"
ENTRY_COLUMNS = {"word": "string", "vector": "array<float>"}


@dataclass(frozen=True)
class VectorModel:
    """Loaded ``vectors`` (item, vector) with the vector size and word count from the metadata."""

    vectors: DataFrame
    vector_size: int
    num_words: int


def save_vectors(vectors: DataFrame, model_dir: str, vector_size: int) -> None:
    """Save the well-formed (item, vector) rows to a directory with no existing model.

    The metadata is written last, so an interrupted save cannot be loaded.
    """
    spark = vectors.sparkSession
    entries = vectors.selectExpr(
        "string(item) AS word", "CAST(vector AS array<float>) AS vector"
    )
    entries.filter(is_well_formed(F.col("vector"), vector_size)).write.parquet(
        f"{model_dir}/data"
    )
    num_words = spark.read.schema(entries.schema).parquet(f"{model_dir}/data").count()
    metadata = {
        "class": MODEL_CLASS,
        "version": FORMAT_VERSION,
        "vectorSize": vector_size,
        "numWords": num_words,
    }
    files.write_text(
        spark, f"{model_dir}/metadata/part-00000", json.dumps(metadata) + "\n"
    )


def load_vectors(spark: SparkSession, model_dir: str) -> VectorModel:
    """Load a saved model, validating its format and checking its data against the metadata."""
    if not files.exists(spark, f"{model_dir}/metadata"):
        raise ModelFormatError(f"{model_dir} has no metadata")
    metadata = json.loads(spark.read.text(f"{model_dir}/metadata").first().value)
    model_format = (metadata.get("class"), metadata.get("version"))
    if model_format != (MODEL_CLASS, FORMAT_VERSION):
        raise ModelFormatError(
            f"{model_dir} has an unknown class or version: {model_format}"
        )
    entries = spark.read.parquet(f"{model_dir}/data")
    if dict(entries.dtypes) != ENTRY_COLUMNS:
        raise ModelFormatError(
            f"{model_dir} has entries of another schema: {entries.dtypes}"
        )

    vector_size = metadata.get("vectorSize")
    num_words = metadata.get("numWords")
    row_count, valid_count = entries.agg(
        F.count("*"), F.count_if(F.array_size("vector") == vector_size)
    ).first()
    if row_count != num_words:
        raise ModelFormatError(
            f"{model_dir} should have {num_words} entries but has {row_count}"
        )
    if valid_count != row_count:
        raise ModelFormatError(
            f"{model_dir} has {row_count - valid_count} vectors whose size is not {vector_size}"
        )
    return VectorModel(
        entries.selectExpr("word AS item", "vector"), vector_size, num_words
    )


def require_empty_folder(spark: SparkSession, model_dir: str) -> None:
    """Raise if ``model_dir`` is not empty, to fail fast before an expensive training run."""
    if files.list_directory(spark, model_dir):
        raise FileExistsError(
            f"{model_dir} is not empty; a saved model is never overwritten"
        )


def save_trained_model(model: DataFrame, model_dir: str, vector_size: int) -> None:
    """Save a trained model with a ``summary`` of each item's count, rank and vector sums."""
    vector = F.col("vector")
    sums = {"component_sum": component_sum(vector), "square_sum": dot(vector, vector)}
    model.withColumns(sums).select("item", "cnt", "idx", *sums).write.parquet(
        f"{model_dir}/summary"
    )
    save_vectors(model, model_dir, vector_size)


def load_trained_model(spark: SparkSession, model_dir: str) -> VectorModel:
    """Like ``load_vectors``, but join ``cnt, idx, component_sum, square_sum`` from the summary."""
    model = load_vectors(spark, model_dir)
    if not files.exists(spark, f"{model_dir}/summary"):
        raise ModelFormatError(f"{model_dir} has no summary of a training")
    joined_df = model.vectors.join(spark.read.parquet(f"{model_dir}/summary"), "item")
    if joined_df.count() != model.num_words:
        raise ModelFormatError(f"{model_dir} has a summary of other items")
    return replace(model, vectors=joined_df)
