"""Bloom filter for dropping rows with no matching join key before a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

_WORDS, _KEYS_PER_BLOCK = 8, 48


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, expected_num_keys: int, max_blocks: int = 1 << 20
) -> DataFrame:
    """Keep rows whose key is in ``keys_df``, with a false positive rate of about 1% at ``expected_num_keys`` keys.

    ``keys_df`` has one column, which must exist in ``df`` with the same type. Rows sharing a key are kept or dropped
    together.

    Uses a split block Bloom filter: each key sets one bit in each word of one 64-byte block. The blocks are broadcast,
    so their number is capped at ``max_blocks``. The default fits 50 million keys; beyond that, false positives rise.
    """
    (key,) = keys_df.columns
    block_expr = f"pmod(xxhash64(0, {key}), {min(expected_num_keys // _KEYS_PER_BLOCK + 1, max_blocks)})"
    bit_masks = {
        f"_word_{i}": f"shiftleft(1L, int(shiftright(xxhash64(1, {key}), {6 * i}) & 63))"
        for i in range(_WORDS)
    }
    blocks_df = (
        keys_df.withColumn("_block", expr(block_expr))
        # Shuffling the keys is cheaper than shuffling every task's sparse partial aggregate of each block.
        .repartition("_block")
        .groupBy("_block")
        .agg(*(expr(f"bit_or({mask}) AS {word}") for word, mask in bit_masks.items()))
    )
    might_contain = " AND ".join(
        [
            f"{block_expr} = _block",
            *(f"({word} & {mask}) != 0" for word, mask in bit_masks.items()),
        ]
    )
    return df.join(broadcast(blocks_df), expr(might_contain)).drop(*blocks_df.columns)
