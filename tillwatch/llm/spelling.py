"""Group likely misspellings in a corpus with their much more frequent canonical spellings.

Word pairs at edit distance 1 are found by composing the vocabulary's minimal acceptor with a one-edit transducer and
then with the acceptor again. A large vocabulary does not fit on one machine, so the acceptor is split into logical
*partitions* (the ``part`` column), each with its own initial state. A partition covers one length of the shorter word
and one *window* containing the edit. It holds the words that share the prefix and suffix around that window, and
accepts their substrings inside it. Each pair belongs to exactly one partition. Skewed partitions, such as when a third
of all words share their first half, are split further by halving the window.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit, min_by, pmod, struct, when

from tillwatch.llm.acceptor import Acceptor, iter_one_edit_pairs
from tillwatch.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from tillwatch.llm.batches import BATCH_BYTES, map_batches, map_groups
from tillwatch.llm.frames import (
    get_shuffle_partitions,
    shuffles_released,
    sanitized_text,
)
from tillwatch.llm.words import WordSpans, split_words
from tillwatch.operators.joins import lookup
from tillwatch.operators.unions import union_all
from tillwatch.sources.scratch import (
    materialize,
    materialize_with_metric,
    drop_scratch_tables,
)

LETTERS_PER_PARTITION = 500_000

_END_OF_WORD = sys.maxunicode + 1
# UTF-8 encodes U+00C0 to U+00FF as this lead byte followed by one continuation byte.
_ACCENTED_LEAD_BYTE = 0xC3
_NEIGHBOUR_SCHEMA = "word string, n_near long, best string, best_n long"


def extract_words(texts: pa.Array) -> WordSpans:
    """Extract maximal runs of ASCII letters and U+00C0 to U+00FF, lowercasing only A to Z."""
    lowercased = Ragged.from_strings(pc.ascii_lower(texts))
    is_lead_byte = lowercased.values == _ACCENTED_LEAD_BYTE
    is_word_byte = (lowercased.values - ord("a") < 26) | is_lead_byte
    is_word_byte[1:] |= is_lead_byte[:-1]
    return split_words(lowercased, is_word_byte)


def word_counts(docs: DataFrame, min_letters: int = 1) -> DataFrame:
    """Return each distinct ``word`` from ``extract_words`` with at least ``min_letters``, and its count ``n``."""

    def count_words(texts: pa.Array) -> Iterator[pa.RecordBatch]:
        words, word_ids = extract_words(texts).distinct()
        counts = pa.record_batch(
            {"word": words, "n": np.bincount(word_ids.values, minlength=len(words))}
        )
        yield counts.filter(pc.greater_equal(pc.utf8_length(words), min_letters))

    partial_counts = map_batches(
        docs.select(sanitized_text()),
        count_words,
        "word string, n long",
        2 * BATCH_BYTES,
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def _split_partitions(members: DataFrame, part_letters: int) -> DataFrame:
    """Assign each word a ``part`` for each half of its window, dropping partitions that cannot contain a pair.

    The window spans ``low`` to ``high`` in a word of ``size`` letters plus its end marker, and extends one position
    further in a longer word.
    """
    midpoint = "int((low + high) div 2)"
    affixes = "substr(word, 1, low) || substr(word, high + length(word) - size + 1)"
    members = (
        members.selectExpr(
            "word",
            "n",
            "size",
            f"stack(2, low, {midpoint}, {midpoint}, high) AS (low, high)",
        )
        .where("low < high")
        .withColumn("part", expr(f"concat_ws(' ', size, low, high, {affixes})"))
    )
    partition_stats = (
        members.groupBy("part")
        .agg(
            expr("count(*) > 1 AND bool_or(length(word) = size) AS has_pairs"),
            expr(
                f"sum(high - low) > {part_letters} AND max(high - low) > 1 AS crowded"
            ),
        )
        .where("has_pairs")
    )
    return lookup(members, partition_stats.drop("has_pairs"), "part", "inner")


def _extract_windows(members: pa.RecordBatch, lengths: np.ndarray) -> Ragged:
    """Return the code points in each word's window."""
    utf32_bytes = (
        Ragged.from_strings(members["word"])
        .values.tobytes()
        .decode()
        .encode("utf-32-le")
    )
    terminated = np.insert(
        np.frombuffer(utf32_bytes, "<i4"), lengths_to_offsets(lengths)[1:], _END_OF_WORD
    )
    size, low, high = (members[name].to_numpy() for name in ("size", "low", "high"))
    widths = high - low + lengths - size
    return Ragged.of_lengths(
        terminated[concat_ranges(lengths_to_offsets(lengths + 1)[:-1] + low, widths)],
        widths,
    )


def _find_neighbours_in_partitions(members: pa.RecordBatch) -> pa.Table:
    """Return the neighbour count and most frequent neighbour for each word that has neighbours in its partition.

    The batch must contain complete partitions.
    """
    members = members.sort_by([("n", "descending"), ("word", "ascending")])
    lengths = pc.utf8_length(members["word"]).to_numpy()
    partition_ids = members["part"].dictionary_encode().indices
    acceptor, rows = Acceptor.minimal(
        _extract_windows(members, lengths), partition_ids.to_numpy()
    )
    is_short = lengths == members["size"].to_numpy()
    neighbour_counts = np.zeros(len(members), np.int64)
    best = np.full(len(members), len(members))
    for left, right in iter_one_edit_pairs(acceptor):
        # Skip pairs of two longer words, which are counted in the partitions for their own length.
        pairs = np.stack([rows[left], rows[right]])[:, is_short[rows[left]]]
        np.add.at(neighbour_counts, pairs.ravel(), 1)
        np.minimum.at(best, pairs.ravel(), pairs[::-1].ravel())
    matched_rows = np.flatnonzero(neighbour_counts)
    words = members["word"].take(matched_rows)
    best = members.take(best[matched_rows])
    return pa.table(
        {
            "word": words,
            "n_near": neighbour_counts[matched_rows],
            "best": best["word"],
            "best_n": best["n"],
        }
    )


def with_edit_neighbours(
    words: DataFrame, part_letters: int = LETTERS_PER_PARTITION
) -> DataFrame:
    """Add neighbour statistics to each distinct ``word`` and its count ``n``, and materialize the result.

    Neighbours differ by one inserted, deleted or substituted code point. ``n_near`` is the number of neighbours,
    ``best`` is the most frequent one and ``best_n`` is its count; ties go to the smallest word. Pairs are aggregated
    locally and never shuffled. Each task composes about ``part_letters`` letters at a time.
    """
    by_size = words.selectExpr(
        "word", "n", "explode(array(length(word), length(word) - 1)) AS size"
    )
    pending = by_size.selectExpr("*", "0 AS low", "size + 1 AS high")
    scratch_tables = []
    total_letters = 0
    has_skew = True
    metric = expr(
        "struct(bool_or(crowded), coalesce(sum(if(crowded, 0, high - low)), 0))"
    )
    while has_skew:
        members, (has_skew, new_letters) = materialize_with_metric(
            _split_partitions(pending, part_letters), "word-parts", metric
        )
        pending = members.where("crowded")
        scratch_tables = [*scratch_tables, members]
        total_letters = total_letters + new_letters

    num_partitions = get_shuffle_partitions(words.sparkSession)
    num_groups = num_partitions * max(
        1, math.ceil(total_letters / part_letters / num_partitions)
    )
    members = (
        union_all(scratch_tables)
        .where("NOT crowded")
        .withColumn("group", pmod(F.hash("part"), lit(num_groups)))
    )
    best = min_by(struct("best", "best_n"), struct(-col("best_n"), "best")).alias(
        "leader"
    )
    neighbours = map_groups(
        members, "group", _find_neighbours_in_partitions, _NEIGHBOUR_SCHEMA
    )
    neighbours = (
        neighbours.groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), best)
        .select("word", "n_near", "leader.*")
    )
    result = materialize(
        words.select("word", "n").join(neighbours, "word", "left").fillna(0, "n_near"),
        "near-words",
    )
    drop_scratch_tables(*scratch_tables)
    return result


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve each ``word`` that has a ``form`` to the ``root`` at the end of its chain of forms.

    Uses pointer jumping, so each iteration doubles the number of links followed.
    """
    roots = forms.where("form IS NOT NULL").selectExpr("word", "form AS root")
    changed = True
    while changed:
        next_roots = lookup(
            roots.select("word", "root"),
            roots.selectExpr("word AS root", "root AS further"),
            "root",
        )
        next_roots = next_roots.selectExpr(
            "word", "coalesce(further, root) AS root", "further IS NOT NULL AS moved"
        )
        previous_roots, (roots, changed) = roots, materialize_with_metric(
            next_roots, "word-roots", bool_or("moved")
        )
        drop_scratch_tables(previous_roots)
    return roots.drop("moved")


def find_spelling_variants(
    docs: DataFrame,
    min_letters: int = 6,
    min_count: int = 5,
    dominance: int = 5,
    part_letters: int = LETTERS_PER_PARTITION,
) -> DataFrame:
    """Map each ``word`` with at least ``min_letters`` letters and ``min_count`` occurrences to its canonical spelling.

    Words come from ``extract_words``, and are neighbours if they differ by one inserted, deleted or substituted code
    point. A word has ``n`` occurrences in the corpus and ``n_near`` neighbours. ``form`` is its most frequent neighbour
    and ``form_n`` is that neighbour's count, provided it is at least ``dominance`` times ``n``; otherwise both are
    null. Ties go to the smallest word in code point order. ``root`` is the end of the chain of forms, or the word
    itself if it has no form.

    Texts and words are never truncated. Null and empty texts have no words, and duplicate rows are each counted. Empty
    input returns no rows. Only the ``text`` column is used.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must be above 1, or two words could be each other's form"
        )
    with shuffles_released(docs.sparkSession):
        words = materialize(
            word_counts(docs, min_letters).where(col("n") >= min_count), "word-counts"
        )
        neighbours = with_edit_neighbours(words, part_letters)
        drop_scratch_tables(words)
        is_dominant = col("best_n") >= dominance * col("n")
        form, form_n = (when(is_dominant, col(name)) for name in ("best", "best_n"))
        forms = neighbours.withColumns({"form": form, "form_n": form_n})
        with_roots = forms.join(_resolve_roots(forms), "word", "left")
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )
