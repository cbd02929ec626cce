"""Exact token counting that skips BPE merges for pre-tokens known to encode to a single token."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillwatch.llm.arrays import Ragged
from tillwatch.llm.batches import make_batched_udf
from tillwatch.llm.bpe import Vocabulary
from tillwatch.llm.frames import sanitized_text


def find_single_token_strings(vocabulary: Vocabulary) -> pa.Array:
    """Return the vocabulary strings that encode to exactly one token when used as a pre-token.

    Vocabulary membership doesn't guarantee this, since the merge rules may produce a different segmentation, so each
    string is encoded once to check.
    """
    strings = vocabulary.token_bytes.take(
        np.flatnonzero(vocabulary.token_bytes.lengths)
    )
    return strings.to_binary().filter(vocabulary.merge(strings).lengths == 1)


def with_token_counts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``, the token count of ``text``, matching the tokenizers library with no special tokens added.

    Each row is counted independently, regardless of its id, and is never truncated. Null and empty texts have 0 tokens,
    and a special token's string counts as 1. Empty input returns no rows. An existing ``n_tokens`` column is replaced.
    No shuffle is needed, and only the vocabulary is broadcast.
    """
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(
        (vocabulary, find_single_token_strings(vocabulary))
    )

    def count_tokens(texts: pa.Array) -> pa.Array:
        vocab, single_token_strings = vocabulary_bc.value
        pre_tokens, pre_token_ids = vocab.pre_tokens(texts)
        merge_indices = np.flatnonzero(
            pc.invert(pc.is_in(pre_tokens.view(pa.binary()), single_token_strings))
        )
        counts = np.ones(len(pre_tokens) + len(vocab.specials), np.int64)
        counts[merge_indices] = vocab.merge(
            Ragged.from_strings(pre_tokens.take(merge_indices))
        ).lengths
        return pa.array(
            Ragged(counts[pre_token_ids.values], pre_token_ids.offsets).sums()
        )

    return docs.withColumn(
        "n_tokens",
        make_batched_udf(docs.sparkSession, count_tokens, "long")(sanitized_text()),
    )
