"""Tests for bit packing and the token file write/read round trip."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, documents, random_words
from tillwatch.llm.bpe import get_tokenizer_path
from tillwatch.llm.queries import WORD_VOCABULARY
from tillwatch.llm.token_files import (
    bits_per_id,
    pack_ids,
    read_token_files,
    unpack_ids,
    write_token_files,
)


def test_bits_per_id_returns_minimum_bit_width():
    assert [
        bits_per_id(vocab_size) for vocab_size in (1, 2, 3, 32_000, 65_536, 65_537)
    ] == [1, 1, 2, 15, 16, 17]


@pytest.mark.parametrize("bits", range(1, 32))
def test_packs_ids_as_little_endian_bitstream(bits):
    rng = np.random.default_rng(bits)
    for count in (0, 1, 63, 64, 203):
        ids, positions = rng.integers(1 << bits, size=count), rng.permutation(count)
        packed = pack_ids(ids, bits)
        assert int.from_bytes(packed, "little") == sum(
            int(token_id) << bits * i for i, token_id in enumerate(ids)
        )
        assert 0 <= 8 * len(packed) - count * bits < 64
        assert (unpack_ids(packed, bits, positions) == ids[positions]).all()


@pytest.mark.parametrize("number", [-1, 8])
def test_rejects_out_of_range_ids(number):
    with pytest.raises(ValueError, match="3 bits"):
        pack_ids(np.array([number]), 3)


@pytest.mark.parametrize(("end_id", "bits"), [(2, 16), (70_000, 17)])
def test_edge_case_rows_round_trip_in_order_across_shards(
    sharded, tmp_path, end_id, bits
):
    rng = random.Random(0)
    tokenizer_path = get_tokenizer_path(WORD_VOCABULARY)
    output_dir = str(tmp_path / "token files")
    texts = [
        "no id",
        *EDGE_CASE_TEXTS,
        *(" ".join(random_words(rng, size)) for size in (20_000, *range(30))),
        "copy",
        "copy",
    ]
    ids = [None, *range(-5, len(texts) - 8), 2**62, 2**62]
    conflicting_columns = dict.fromkeys(["start", "origin", "shard"], lit("x"))
    docs_df = documents(sharded, texts[::-1], ids[::-1]).withColumns(
        conflicting_columns
    )
    write_token_files(docs_df, output_dir, tokenizer_path, end_id)

    reference_tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    offset = 0
    for doc_id, text in zip(ids, texts):
        expected.append(
            (
                doc_id,
                offset,
                [
                    *reference_tokenizer.encode(
                        text or "", add_special_tokens=False
                    ).ids,
                    end_id,
                ],
            )
        )
        offset += len(expected[-1][2])
    shards = list((tmp_path / "token files" / "shards").iterdir())
    assert len(shards) > 1 and {shard.read_bytes()[7] for shard in shards} == {bits}
    assert sum(shard.stat().st_size for shard in shards) < offset * bits / 8 + 16 * len(
        shards
    )

    # Simulate an orphaned shard left by a task that failed mid-write.
    (shards[0].parent / "00000000-lost.bin").write_bytes(b"TOKPACK\x10junk")
    assert (
        sorted(
            map(tuple, read_token_files(sharded, output_dir).collect()),
            key=lambda row: row[1],
        )
        == expected
    )
    subset_df = read_token_files(
        sharded, output_dir, documents(sharded, ["", ""], [13, 30])
    )
    assert sorted(map(tuple, subset_df.collect())) == [
        row for row in expected if row[0] in (13, 30)
    ]


def test_empty_table_writes_empty_dataset_and_rejects_overwrite(spark, tmp_path):
    args = documents(spark, []), str(tmp_path), get_tokenizer_path(WORD_VOCABULARY), 2
    write_token_files(*args)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(*args)


def test_raises_on_truncated_shard(spark, tmp_path):
    write_token_files(
        documents(spark, ["some words " * 20]),
        str(tmp_path),
        get_tokenizer_path(WORD_VOCABULARY),
        2,
    )
    (shard,) = (tmp_path / "shards").iterdir()
    shard.write_bytes(shard.read_bytes()[:20])
    with pytest.raises(Exception, match="cut short"):
        read_token_files(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("scheme", ["", "file:"])
def test_writes_shards_next_to_index_when_path_has_special_characters(
    spark, tmp_path, scheme
):
    output_dir = tmp_path / "run #1 é 5%"
    write_token_files(
        documents(spark, [""]),
        f"{scheme}{output_dir}",
        get_tokenizer_path(WORD_VOCABULARY),
        2,
    )
    assert sorted(path.name for path in output_dir.iterdir()) == ["index", "shards"]
    assert read_token_files(spark, str(output_dir)).collect() == [(0, 0, [2])]
