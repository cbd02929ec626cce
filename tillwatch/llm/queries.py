"""Predefined corpus jobs. Each takes a Spark session and a directory of Parquet tables, and returns per-row results.

The jobs return counts and digests for comparing runs. Use the underlying operators to get texts, spans and ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    transform,
)

from tillwatch.llm.batches import BATCH_BYTES
from tillwatch.llm.bpe import Vocabulary, get_tokenizer_path
from tillwatch.llm.decontamination import with_benchmark_overlap
from tillwatch.llm.embedding_duplicates import cluster_embedding_duplicates
from tillwatch.llm.encoding import with_round_trip
from tillwatch.llm.frames import sanitized_text
from tillwatch.llm.language import train_language_model, with_language
from tillwatch.llm.lexical_search import find_top_matches
from tillwatch.llm.near_duplicates import cluster_near_duplicates
from tillwatch.llm.ngram_scoring import score_texts
from tillwatch.llm.secret_scan import SECRET_PATTERNS, SecretScanner, with_secrets
from tillwatch.llm.spelling import find_spelling_variants
from tillwatch.llm.suffix_dedup import remove_repeated_passages
from tillwatch.llm.token_counts import with_token_counts
from tillwatch.llm.token_files import read_token_files, write_token_files
from tillwatch.llm.toxicity import ToxicityModel, train_toxicity_model, with_toxicity
from tillwatch.sources.scratch import new_scratch_path

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size to keep Python worker memory low, unless the session already sets it."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 4 * BATCH_BYTES)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _size(array: Column | str) -> Column:
    return size(array).cast("long")


def build_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the ``labels`` table in ``data_dir``, holding out 20% for evaluation."""
    return train_toxicity_model(
        docs, read_table(docs.sparkSession, data_dir, "labels").where(~_in_fold(0, 5))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    return with_toxicity(docs, build_toxicity_model(docs, data_dir)).select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by 50-byte substrings of earlier documents, and hash the remaining text."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        _size("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 0.8."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.8
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on a 75% split of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    predictions = with_language(docs, train_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    vocabulary = Vocabulary.from_file(
        get_tokenizer_path(WORD_VOCABULARY, tokenizer_dir)
    )
    return with_round_trip(
        read_table(spark, data_dir, "documents"), vocabulary, as_bytes=True
    ).selectExpr(
        "doc_id",
        "octet_length(token_ids) div 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches and cluster among same-label vectors with cosine similarity of at least 0.98."""
    return cluster_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a context window of ``limit`` tokens."""
    vocabulary = Vocabulary.from_file(
        get_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    )
    return with_token_counts(
        read_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        octet_length(sanitized_text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


def secret_findings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's match count per secret pattern, a digest of those full-match spans, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        formatted = transform(
            secrets,
            lambda secret: concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return array_join(formatted, ",")

    scanner = SecretScanner(
        get_tokenizer_path(BYTE_RANKS, tokenizer_dir), whole_matches=True
    )
    return with_secrets(read_table(spark, data_dir, "documents"), scanner).select(
        "doc_id",
        *(_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in SECRET_PATTERNS),
        sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return with_benchmark_overlap(docs, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        _size("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def packed_token_files(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as bit-packed token files, and read back each document's offset, length and checksum."""
    output_path = out_dir or new_scratch_path(spark, "token-files")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        docs, output_path, get_tokenizer_path(WORD_VOCABULARY, tokenizer_dir), end_id=2
    )
    return read_token_files(spark, output_path, as_bytes=True).selectExpr(
        "doc_id",
        "start",
        "octet_length(token_ids) div 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood with a trigram model trained on an 80% split of the documents."""
    held_out = _in_fold(1, 5)
    scores = score_texts(
        read_table(spark, data_dir, "documents"), learn_from=~held_out, order=3
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents per benchmark item by shared distinctive terms, including paraphrased leaks."""
    return find_top_matches(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark")),
        count=10,
    )


def word_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each sufficiently long word to a word at edit distance 1 that is five times as frequent, if one exists."""
    return find_spelling_variants(read_table(spark, data_dir, "documents"))
