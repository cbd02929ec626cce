"""Tests for the built-in corpus jobs on sample tables, checked against reference implementations and held-out labels."""

import hashlib
import re
import struct
import zlib

import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    index_by_id,
    documents,
    reference_embedding_duplicates,
    reference_near_duplicates,
    reference_benchmark_overlap,
    reference_substring_dedup,
    read_sample_table,
)
from tillwatch.llm import queries
from tillwatch.llm.bpe import get_tokenizer_path


@pytest.fixture(scope="module")
def texts(small_dir) -> dict[int, str]:
    table = read_sample_table(small_dir, "documents")
    return {
        doc_id: text or ""
        for doc_id, text in sorted(zip(table["doc_id"], table["text"]))
    }


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_toxicity_precision_and_recall_on_held_out_labels(spark, large_dir):
    rows = index_by_id(queries.toxicity_scores(spark, large_dir))
    labels = read_sample_table(large_dir, "labels")
    assert rows.keys() == set(read_sample_table(large_dir, "documents")["doc_id"])
    for row in rows.values():
        assert row.held_out == (assign_fold(row.doc_id, 5) == 0) and row.predicted == (
            row.score >= 0.5
        )
    ground_truth = zip(labels["doc_id"], labels["toxic"])
    outcomes = [
        (rows[doc_id].predicted, toxic)
        for doc_id, toxic in ground_truth
        if rows[doc_id].held_out
    ]
    true_positives = outcomes.count((1, 1))
    false_negatives = outcomes.count((0, 1))
    false_positives = outcomes.count((1, 0))
    # About 5% of the sample's toxic documents contain no word associated with toxicity in the training labels.
    assert (
        true_positives / (true_positives + false_negatives) >= 0.9
        and true_positives / (true_positives + false_positives) >= 0.95
    )


def test_language_detection_accuracy_on_held_out_documents(spark, medium_dir):
    rows = index_by_id(queries.document_languages(spark, medium_dir))
    docs = read_sample_table(medium_dir, "documents")
    assert all(
        row.held_out == (assign_fold(row.doc_id, 4) == 2) for row in rows.values()
    )
    is_correct = [
        rows[doc_id].lang_pred == lang
        for doc_id, lang in zip(docs["doc_id"], docs["lang"])
        if rows[doc_id].held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_repeated_passages(spark, small_dir, texts):
    assert index_by_id(queries.repeated_passages(spark, small_dir)) == {
        doc_id: (
            doc_id,
            n_bytes := len(texts[doc_id].encode()),
            n_bytes - len(deduped_text),
            len(spans),
            sha256(deduped_text),
        )
        for doc_id, (spans, deduped_text) in reference_substring_dedup(
            texts, 50
        ).items()
    }


def test_near_duplicate_documents(spark, small_dir, texts):
    assert index_by_id(
        queries.near_duplicate_documents(spark, small_dir)
    ) == reference_near_duplicates(texts, 4)


def test_near_duplicate_embeddings(spark, small_dir):
    table = read_sample_table(small_dir, "embeddings")
    rows = list(zip(table["vec_id"], table["embedding"], table["label"]))
    assert index_by_id(
        queries.near_duplicate_embeddings(spark, small_dir)
    ) == reference_embedding_duplicates(rows, 0.98)


def test_bpe_round_trip_and_packed_token_files(spark, small_dir, texts):
    reference_tokenizer = Tokenizer.from_file(
        get_tokenizer_path(queries.WORD_VOCABULARY)
    )
    offset = 0
    encoded, packed = (
        index_by_id(job(spark, small_dir))
        for job in (queries.bpe_round_trip, queries.packed_token_files)
    )
    assert encoded.keys() == packed.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        decoded = reference_tokenizer.decode(ids, skip_special_tokens=False)
        assert encoded[doc_id] == (
            doc_id,
            len(ids),
            sha256(pack_token_ids(ids)),
            sha256(decoded),
        )
        assert packed[doc_id] == (
            doc_id,
            offset,
            len(ids) + 1,
            zlib.crc32(pack_token_ids([*ids, 2])),
        )
        offset += len(ids) + 1


def test_token_counts(spark, small_dir, texts):
    reference_tokenizer = Tokenizer.from_file(
        get_tokenizer_path(queries.BYTE_VOCABULARY)
    )
    assert index_by_id(queries.token_counts(spark, small_dir)) == {
        doc_id: (
            doc_id,
            len(text.encode()),
            n_tokens := len(reference_tokenizer.encode(text).ids),
            n_tokens > 1024,
        )
        for doc_id, text in texts.items()
    }


def test_secret_findings(spark, medium_dir):
    rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    rows = index_by_id(queries.secret_findings(spark, medium_dir))
    docs = read_sample_table(medium_dir, "documents")
    assert any(row.spans for row in rows.values())
    for doc_id, text in zip(docs["doc_id"], docs["text"]):
        findings = [
            (kind, *match.span())
            for kind, pattern, group, min_length in rules
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        ]
        expected_spans = [
            ":".join(map(str, secret))
            for secret in sorted(findings, key=lambda secret: secret[1])
        ]
        counts = (sum(secret[0] == rule[0] for secret in findings) for rule in rules)
        assert rows[doc_id][1:5] == (*counts, sha256(",".join(expected_spans)))
        assert set(expected_spans) <= set(rows[doc_id].spans.split(","))


def test_secret_findings_assignment_span_starts_at_keyword(spark, tmp_path):
    # These credentials are fake test data.
    expected = {
        "👩 my_API_Key\" : 'abc.12' token=12345": "assign:5:23",
        f"secret={'ab1' * 8}": "assign:0:31,hex:7:31",
        f"AKIA{'MADEUP' * 3}TOKEN=made-up": "access:0:27,assign:22:35",
    }
    documents(spark, list(expected)).write.parquet(str(tmp_path / "documents.parquet"))
    rows = index_by_id(queries.secret_findings(spark, str(tmp_path)))
    for doc_id, spans in enumerate(expected.values()):
        assert (
            rows[doc_id].n_assign,
            rows[doc_id].spans,
            rows[doc_id].base_sha256,
        ) == (1, spans, sha256(spans))


def test_benchmark_contamination(spark, small_dir, texts):
    benchmark = read_sample_table(small_dir, "benchmark")
    rows = index_by_id(queries.benchmark_contamination(spark, small_dir))
    assert any(row.contaminated for row in rows.values())
    for doc_id, text in texts.items():
        n_words, n_hit, matched_items = reference_benchmark_overlap(
            text, list(zip(benchmark["item_id"], benchmark["text"])), 10
        )
        assert rows[doc_id] == (
            doc_id,
            n_words,
            n_hit,
            len(matched_items),
            sha256(",".join(matched_items)),
            n_hit > 0,
        )


@pytest.mark.parametrize(
    "job",
    [queries.token_counts, queries.secret_findings, queries.benchmark_contamination],
)
def test_scan_plans_have_pruned_columns_one_python_eval_and_no_shuffle(
    spark, small_dir, capsys, job
):
    job(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
