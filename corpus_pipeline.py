"""Five-stage pipeline that turns raw documents into a packed training sequence layout.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last preserve the input columns. ``sf_dir`` contains the ``documents``, ``labels`` and
``benchmark`` Parquet tables. Null text is treated as empty, and empty input yields empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from simrec.llm.decontamination import decontaminate
from simrec.llm.packing import assemble_sequences
from simrec.llm.pii import redact, train_span_classifier
from simrec.llm.queries import pack_documents, read_table, train_toxicity_chain
from simrec.llm.simhash import drop_near_duplicates
from simrec.llm.toxicity import drop_toxic
from simrec.runtime import stage
from simrec.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged by the toxicity classifier chain, based only on each row's text."""
    return drop_toxic(docs, train_toxicity_chain(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id per SimHash cluster, also removing exact duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop documents that are more than 20% contaminated."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders without dropping any rows."""
    return redact(docs, train_span_classifier(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into as few sequences as possible, returning one row per chunk."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, stages: Sequence = STAGES) -> DataFrame:
    """Run the stages on ``documents``, staging each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in stages:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def build_training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline like ``run``, but return one row per sequence with its token ids."""
    return assemble_sequences(
        pack_documents(run(spark, sf_dir, STAGES[:-1]), with_ids=True)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a corpus into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder of the input tables")
    parser.add_argument("output_dir", help="a new folder for the sequences as Parquet")
    options = parser.parse_args()
    sequences = build_training_sequences(
        build_session("corpus-pipeline"), options.data_dir
    )
    sequences.write.parquet(options.output_dir)
