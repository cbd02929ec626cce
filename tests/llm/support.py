"""Test data builders and naive reference implementations of the operators."""

import random
import re
from collections.abc import Iterable, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Synthetic texts covering edge cases in whitespace, casing, Unicode and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c  ",
    "a",
    "\x00\x00 nul \x1c\x1f\x85\xa0\u2003\u3000x \u2028 y",
    "It's they'RE we'll 'd ''s o'clock'",
    "İstanbul ΟΔΥΣΣΕΥΣ ẞ ǅ J\u030c e\u0301 \u212b 한 \u1112\u1161\u11ab",
    "東京タワー、١٢٣ ½ ² 12345 3.14 👩\u200d👧 \U0010ffff",
    "<|endoftext|>",
    "a<|endoftext|><|startoftext|> b <|ENDOFTEXT|> <|endoftext| ",
    "x" * 5000 + " " + "no" * 3000 + "!" * 700 + " " * 300,
]


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": doc_ids, "text": pa.array(texts, pa.string())})
    ).coalesce(2)


def index_by_id(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def read_sample_table(data_dir: str, name: str) -> dict[str, list]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pydict()


def random_words(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghilmnoprstu"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)]


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def tokenize_lowercase(text: str | None, pattern: bytes) -> list[bytes]:
    return re.findall(pattern, (text or "").encode().lower())


def make_shingles(words: Sequence, length: int) -> list[tuple]:
    return [
        tuple(words[i : i + length])
        for i in range(max(len(words) - length + 1, bool(words)))
    ]


def reference_near_duplicates(
    texts: dict[int, str | None], shingle_words: int, threshold_pct: int = 80
) -> dict[int, tuple]:
    shingles = {
        doc_id: set(
            make_shingles(tokenize_lowercase(text, rb"[^ \t-\r]+"), shingle_words)
        )
        for doc_id, text in texts.items()
    }
    edges = (
        (left, right)
        for left, right in combinations(shingles, 2)
        if (n_shared := len(shingles[left] & shingles[right]))
        and 100 * n_shared
        >= threshold_pct * (len(shingles[left]) + len(shingles[right]) - n_shared)
    )
    roots = reference_connected_components(shingles, edges)
    return {
        doc_id: (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    }


def reference_substring_dedup(
    texts: dict[int, str | None], length: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes of each document."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows, removed_mask = [
            data[i : i + length] for i in range(len(data) - length + 1)
        ], bytearray(len(data))
        for i, window in enumerate(windows):
            if window in seen:
                removed_mask[i : i + length] = b"x" * length
        seen.update(windows)
        remaining = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results[doc_id] = [
            match.span() for match in re.finditer(b"x+", removed_mask)
        ], remaining
    return results


def reference_benchmark_overlap(
    text: str | None, items: Sequence[tuple], window_words: int
) -> tuple[int, int, list[str]]:
    """Return the text's word count, its number of matched words and the ids of the matching benchmark items."""
    pattern = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    words = tokenize_lowercase(text, pattern)
    hit_positions = set()
    item_ids = set()
    positions_by_word = {}
    for i, word in enumerate(words):
        positions_by_word.setdefault(word, []).append(i)
    for item_id, item_text in items:
        for shingle in make_shingles(
            tokenize_lowercase(item_text, pattern), window_words
        ):
            for i in positions_by_word.get(shingle[0], ()):
                if tuple(words[i : i + len(shingle)]) == shingle:
                    hit_positions.update(range(i, i + len(shingle)))
                    item_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, item_ids - {None}))


def reference_embedding_duplicates(
    rows: Sequence[tuple], threshold: float
) -> dict[int, tuple]:
    valid = {
        vec_id: (np.array(vector) / np.linalg.norm(vector), (label, len(vector)))
        for vec_id, vector, label in rows
        if label is not None
        and vector
        and None not in vector
        and np.isfinite(vector).all()
        and any(vector)
    }
    edges = [
        (left, right)
        for left, right in combinations(valid, 2)
        if valid[left][1] == valid[right][1]
        and valid[left][0] @ valid[right][0] >= threshold
    ]
    degrees = dict(zip(*np.unique(edges, return_counts=True)))
    roots = reference_connected_components([row[0] for row in rows], edges)
    return {
        vec_id: (vec_id, degrees.get(vec_id, 0), root, root == vec_id)
        for vec_id, root in roots.items()
    }
