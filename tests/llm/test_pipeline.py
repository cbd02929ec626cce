"""Tests for the pipeline stages from raw documents to token ids. All insults and credentials are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import random_words
from tillwatch.llm.bpe import get_tokenizer_path
from tillwatch.llm.queries import WORD_VOCABULARY
from tillwatch.sources.scratch import materialize, new_scratch_path, scratch_scope

CONFLICTING_COLUMNS = [
    "toxicity",
    "kept",
    "toxic",
    "n_hit",
    "spans",
    "secrets",
    "token_ids",
    "decoded",
    "count",
    "a.b",
]


def make_sentence(seed: int, num_words: int = 80) -> str:
    return " ".join(random_words(random.Random(str(seed)), num_words))


CLEAN_DOCS = {doc_id: make_sentence(doc_id) for doc_id in range(200)}
CLEAN_DOCS |= {200: None, 201: None, 202: "", 203: make_sentence(203, 50_000)}
TOXIC_DOCS = {
    doc_id: f"{make_sentence(doc_id)} You wazzock!" for doc_id in range(-40, 0)
}
DUPLICATE_DOCS = {300: make_sentence(0), 301: f"{make_sentence(1)} indeed"}
CONTAMINATED_DOCS = {400: f"{make_sentence(400)} {make_sentence(999, 10).upper()}"}
# Document 500 has a toxic near-duplicate with a smaller id, which is filtered out before deduplication runs.
RETAINED_EDGE_CASE_DOCS = {
    500: make_sentence(-1),
    501: f"{make_sentence(501)} {make_sentence(999, 9)}",
    None: make_sentence(2),
}
SECRET_DOCS = {600: "Log in with password=made-up-99 today"}


def write_input_dir(input_dir, rows: list[tuple]) -> str:
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    metadata_columns = {
        "lang": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.nulls(len(rows), pa.int64()),
    }
    labelled_ids = range(-30, 150)
    tables = {
        "documents": {"doc_id": ids, "text": texts}
        | metadata_columns
        | dict.fromkeys(CONFLICTING_COLUMNS, ids),
        "labels": {
            "doc_id": labelled_ids,
            "toxic": [int(doc_id < 0) for doc_id in labelled_ids],
        },
        "benchmark": {"item_id": [1, 2], "text": [make_sentence(999, 30), None]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), input_dir / f"{name}.parquet")
    return str(input_dir)


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_input_dir(
        tmp_path,
        [
            *(
                CLEAN_DOCS
                | TOXIC_DOCS
                | DUPLICATE_DOCS
                | CONTAMINATED_DOCS
                | RETAINED_EDGE_CASE_DOCS
                | SECRET_DOCS
            ).items(),
            (7, CLEAN_DOCS[7]),
        ],
    )


def test_each_stage_affects_only_its_target_documents(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes = docs_df.dtypes
    redacted_docs = (
        CLEAN_DOCS
        | RETAINED_EDGE_CASE_DOCS
        | {600: "Log in with password=[REDACTED] today"}
    )
    retained_docs = CLEAN_DOCS | RETAINED_EDGE_CASE_DOCS | SECRET_DOCS
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES,
        [
            retained_docs | CONTAMINATED_DOCS | DUPLICATE_DOCS,
            retained_docs | CONTAMINATED_DOCS,
            retained_docs,
            redacted_docs,
        ],
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        rows = docs_df.collect()
        assert docs_df.dtypes == input_dtypes and all(
            row[column] == row.doc_id for row in rows for column in CONFLICTING_COLUMNS
        )
        assert {row.doc_id: row.text for row in rows} == expected, name

    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_VOCABULARY))
    rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    assert len(rows) == len(redacted_docs)
    assert {row.doc_id: row.token_ids for row in rows} == {
        doc_id: reference_tokenizer.encode(text or "").ids
        for doc_id, text in redacted_docs.items()
    }


def test_runs_on_empty_corpus_and_removes_intermediate_outputs(spark, tmp_path):
    with scratch_scope(spark):
        scratch_dir = Path(new_scratch_path(spark, "unused")).parent
        result_df = corpus_pipeline.run(spark, write_input_dir(tmp_path, []))
        assert (
            result_df.columns == ["doc_id", "token_ids", "n_tokens", "decoded_sha256"]
            and result_df.collect() == []
        )
        assert [
            marker.parent.name.split("-")[0] for marker in scratch_dir.rglob("_SUCCESS")
        ] == ["bpe"]
