"""End-to-end pipeline tests on a corpus with injected cases. Insults and addresses are synthetic."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from simrec.llm.queries import PACKING_TOKENIZER, resolve_tokenizer_path
from simrec.runtime import stage
from tests.llm.support import documents, generate_edge_case_texts, prose
from tests.support import create_df

ITEM = prose("item", 20)
LONG = prose("long original", 3000)
CLEAN_TEXTS = {n: prose(n, 150, vocabulary=400) for n in range(200)}
TOXIC_TEXTS = {n: f"{prose(n, 60, vocabulary=400)} you idiot" for n in range(200, 240)}
INJECTED_TEXTS = {
    300: CLEAN_TEXTS[5],
    301: LONG,
    302: f"{LONG} more",
    303: f"{prose('own', 200)}. {ITEM}.",
    304: f"Question: {ITEM}",
    305: f"{prose('letter', 50)} write to someone@example.org",
}


def write_corpus(spark, data_dir, texts: list) -> str:
    labels = [
        (n, int(n in TOXIC_TEXTS))
        for n, _ in texts
        if n in CLEAN_TEXTS | TOXIC_TEXTS and n % 4
    ]
    documents(spark, texts).write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark = create_df(
        spark, [(1, ITEM)] if texts else [], "item_id long, text string"
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> list:
    """Return the input DataFrame followed by the output of each stage."""
    texts = [
        *(CLEAN_TEXTS | TOXIC_TEXTS | INJECTED_TEXTS).items(),
        *generate_edge_case_texts(),
    ]
    data_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), texts)
    dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, run_stage in corpus_pipeline.STAGES:
        dfs.append(stage(run_stage(spark, dfs[-1], data_dir)))
    return dfs


def changes(results: list, stage_number: int) -> tuple[Counter, dict]:
    """Return the IDs of the rows a stage drops or rewrites, and the rewritten texts by ID."""
    before, after = (
        Counter(results[n].collect()) for n in (stage_number - 1, stage_number)
    )
    changed_ids = Counter(row.doc_id for row in (before - after).elements())
    assert all(row.n_chars == len(row.text) for row in after - before)
    return changed_ids, {row.doc_id: row.text for row in after - before}


def test_stages_before_packing_preserve_schema(results):
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])


def test_toxicity_filter_drops_only_toxic_documents(results):
    assert changes(results, 1) == (Counter(list(TOXIC_TEXTS)), {})


def test_deduplication_keeps_one_document_per_group(results):
    assert changes(results, 2) == (
        Counter([300, 302, 9002, 9003, 9006, None, None]),
        {},
    )


def test_decontamination_removes_benchmark_passages(results):
    assert changes(results, 3) == (
        Counter([303, 304]),
        {303: f"{prose('own', 200)}. ."},
    )


def test_redacts_pii(results):
    assert changes(results, 4) == (
        Counter([305]),
        {305: f"{prose('letter', 50)} write to [EMAIL]"},
    )


def test_every_remaining_document_is_packed(results):
    first_pieces = results[5].filter("piece = 0").select("doc_id").collect()
    assert Counter(first_pieces) == Counter(results[4].select("doc_id").collect())


def test_empty_corpus_yields_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()


def test_sequences_decode_to_cleaned_documents(spark, tmp_path):
    texts = [(1, "first text"), (2, "first text"), (3, "ask someone@example.org")]
    sequences = corpus_pipeline.build_training_sequences(
        spark, write_corpus(spark, tmp_path, texts)
    )
    (sequence,) = sequences.collect()
    pieces = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    decoded = [tokenizer.decode(piece[:-1].tolist()) for piece in pieces]
    assert dict(zip(sequence.doc_ids, decoded)) == {1: "first text", 3: "ask [EMAIL]"}
