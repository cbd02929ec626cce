"""Convert raw documents to token ids for training: ``spark-submit corpus_pipeline.py DATA_DIR OUT_DIR``.

The data directory contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. Each stage consumes the full
output of the previous stage, and all but the last preserve their input columns, regardless of column names.

Texts are never truncated. Null and empty texts pass through every stage and produce no tokens. Nulls in other columns
have no effect, except that a row with a null id is never treated as a duplicate. Rows that share an id are deduplicated
in the near-duplicate stage. Empty input produces empty output.
"""

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from tillwatch.llm.bpe import Vocabulary, get_tokenizer_path
from tillwatch.llm.decontamination import drop_contaminated
from tillwatch.llm.encoding import with_round_trip
from tillwatch.llm.near_duplicates import drop_near_duplicates
from tillwatch.llm.queries import (
    BYTE_RANKS,
    WORD_VOCABULARY,
    read_table,
    build_toxicity_model,
    configure_arrow_batch_size,
)
from tillwatch.llm.secret_scan import SecretScanner, redact_secrets
from tillwatch.llm.toxicity import drop_toxic
from tillwatch.session import start_session
from tillwatch.sources.scratch import (
    materialize_result,
    drop_scratch_tables,
    scratch_scope,
)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more, using a model trained on the ``labels`` table."""
    return drop_toxic(docs, build_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by Jaccard similarity of five-word shingles (>= 0.8) and keep the smallest id per cluster."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, as the surrounding text may leak the answer."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with ``[REDACTED]`` and update ``n_chars`` for the modified texts."""
    configure_arrow_batch_size(spark)
    return redact_secrets(docs, SecretScanner(get_tokenizer_path(BYTE_RANKS)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, ``n_tokens`` and the SHA-256 digest of the decoded text."""
    configure_arrow_batch_size(spark)
    vocabulary = Vocabulary.from_file(get_tokenizer_path(WORD_VOCABULARY))
    return with_round_trip(docs, vocabulary).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each result is materialized as Parquet and deleted once consumed."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_docs = docs
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir), name)
        drop_scratch_tables(previous_docs)
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit("usage: corpus_pipeline.py DATA_DIR OUT_DIR")
    session = start_session()
    with scratch_scope(session):
        run(session, sys.argv[1]).write.parquet(sys.argv[2])
