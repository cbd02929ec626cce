"""Tests for pre-tokenization, BPE merges, the lexicon and token counts, with ``tokenizers`` as the reference."""

import json
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, index_by_id, documents, random_words
from tillwatch.llm.arrays import Ragged
from tillwatch.llm.bpe import Vocabulary, build_byte_alphabet, get_tokenizer_path
from tillwatch.llm.encoding import (
    compile_lexicon,
    with_decoded_text,
    with_token_ids,
    count_word_frequencies,
)
from tillwatch.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from tillwatch.llm.token_counts import find_single_token_strings, with_token_counts
from tillwatch.llm.transducer import Transducer, compile_transducer

parametrize_vocabularies = pytest.mark.parametrize(
    "name", [WORD_VOCABULARY, BYTE_VOCABULARY]
)

CHARACTERS = "'''   \n\tstrevmldSé\u0301Σİ1٣.!\u3000\x85\x1c語"
TEXT_FRAGMENTS = [*CHARACTERS, "<|endoftext|>", "<|startoftext|>", "the", "'ll", "'re"]
TEXTS = [
    *EDGE_CASE_TEXTS,
    "twice the same",
    "twice the same",
    " ".join(random_words(random.Random(0), 20_000)),
]


@cache
def loaded(name: str) -> tuple[Vocabulary, Tokenizer]:
    return Vocabulary.from_file(get_tokenizer_path(name)), Tokenizer.from_file(
        get_tokenizer_path(name)
    )


def reference_token_ids(name: str, texts: list[str | None]) -> list[list[int]]:
    return [
        loaded(name)[1].encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


def encode_with_bpe(name: str, texts: list[str]) -> list[list[int]]:
    vocabulary = loaded(name)[0]
    ids = vocabulary.encode(
        pa.array(texts, pa.string()),
        lambda words: vocabulary.merge(Ragged.from_strings(words)),
    )
    return ids.to_lists().to_pylist()


def open_transducer(content: bytes, directory: Path) -> Transducer:
    (directory / "lexicon").write_bytes(content)
    return Transducer.open(str(directory / "lexicon"))


def look_up_words(transducer: Transducer, words: list) -> list[list[int]]:
    return (
        transducer.look_up(Ragged.from_strings(pa.array(words, pa.binary())))
        .to_lists()
        .to_pylist()
    )


@parametrize_vocabularies
@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
        max_size=8,
    )
)
def test_encoding_matches_reference_for_arbitrary_text(name, texts):
    assert encode_with_bpe(name, texts) == reference_token_ids(name, texts)


@parametrize_vocabularies
def test_normalization_and_character_classes_match_reference(name):
    code_points = [
        *range(0x400),
        *range(0x2000, 0x2030),
        *range(0x400, 0xD800, 37),
        *range(0xE000, 0x33000, 101),
    ]
    texts = [f"a{char}b {char}{char}1" for char in map(chr, code_points)]
    assert encode_with_bpe(name, texts) == reference_token_ids(name, texts)


@parametrize_vocabularies
def test_merges_match_reference_across_word_lengths(name):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for length in range(1, 90)
        for alphabet in ("a", "etaoin", "=-")
    ]
    assert encode_with_bpe(name, texts) == reference_token_ids(name, texts)


@parametrize_vocabularies
@pytest.mark.parametrize("first", [0x430, 0xE01, 0x3041, 0x4E00, 0xAC00, 0x1F600])
def test_merges_match_reference_for_long_non_latin_runs(name, first):
    rng = random.Random(first)
    characters = [*map(chr, range(first, first + 46)), "e", "s"]
    texts = [
        "".join(rng.choices(characters, k=length)) for length in (*range(1, 60), 5000)
    ]
    assert encode_with_bpe(name, texts) == reference_token_ids(name, texts)


def test_transducer_accepts_only_compiled_words(tmp_path):
    rng = random.Random(2)
    words = sorted({word.encode() for word in random_words(rng, 3000, "abcé?\x00")})
    entries = {word: rng.choices(range(3), k=rng.randint(1, 4)) for word in words[::2]}
    assert look_up_words(
        open_transducer(compile_transducer(entries), tmp_path), words
    ) == [entries.get(word, []) for word in words]


def test_transducer_shares_suffix_states(tmp_path):
    entries = {
        b"walking": [1, 9],
        b"talking": [2, 9],
        b"walked": [1, 8],
        b"talked": [2, 8],
    }
    # One start state, four up to the "k", two inside "ing", one inside "ed", and one on each side of the end marker.
    assert open_transducer(compile_transducer(entries), tmp_path).states == 10


def test_empty_transducer_accepts_nothing(tmp_path):
    transducer = open_transducer(compile_transducer({}), tmp_path)
    assert (
        look_up_words(transducer, [b"a"]) == [[]]
        and look_up_words(transducer, []) == []
    )


def test_lexicon_contains_most_frequent_words(spark, tmp_path):
    vocabulary = loaded(WORD_VOCABULARY)[0]
    docs = documents(
        spark, ["Rare common <|endoftext|> COMMON usual", "usual common", None]
    )
    assert dict(count_word_frequencies(docs, vocabulary).collect()) == {
        "common": 3,
        "usual": 2,
        "rare": 1,
    }
    actual = look_up_words(
        open_transducer(compile_lexicon(docs, vocabulary, max_words=2), tmp_path),
        ["common", "usual", "rare"],
    )
    assert actual == reference_token_ids(WORD_VOCABULARY, ["common", "usual", ""])


@parametrize_vocabularies
def test_encode_decode_and_count_match_reference_for_edge_cases(spark, name):
    vocabulary, reference_tokenizer = loaded(name)
    conflicting_columns = dict.fromkeys(
        ["token_ids", "Decoded", "n_tokens", "word"], lit("mine")
    )
    docs = documents(spark, TEXTS, [None, *range(1, len(TEXTS))]).withColumns(
        conflicting_columns
    )
    rows = index_by_id(
        with_token_counts(
            with_decoded_text(with_token_ids(docs, vocabulary), vocabulary), vocabulary
        )
    )
    for doc_id, ids in enumerate(reference_token_ids(name, TEXTS)):
        row = rows[doc_id or None]
        assert (row.token_ids, row.n_tokens, row.word) == (ids, len(ids), "mine")
        assert row.decoded == reference_tokenizer.decode(ids, skip_special_tokens=False)


@parametrize_vocabularies
def test_decoding_skips_null_and_out_of_range_ids(spark, name):
    vocabulary, reference_tokenizer = loaded(name)
    df = spark.createDataFrame(
        [(0, None), (1, [300, None, -1, 10**6, 127])],
        "doc_id long, token_ids array<int>",
    )
    rows = index_by_id(with_decoded_text(df.coalesce(1), vocabulary))
    assert [rows[0].decoded, rows[1].decoded] == [
        "",
        reference_tokenizer.decode([300, 127]),
    ]


def test_invalid_utf8_counts_as_replacement_character(spark):
    # The text is deliberately invalid UTF-8.
    docs = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS string) AS text")
    counts_df = with_token_counts(docs, loaded(BYTE_VOCABULARY)[0]).select("n_tokens")
    assert counts_df.first()[0] == len(reference_token_ids(BYTE_VOCABULARY, ["a�b"])[0])


def test_empty_input_returns_no_rows(spark):
    vocabulary = loaded(WORD_VOCABULARY)[0]
    docs = documents(spark, [])
    assert (
        with_decoded_text(with_token_ids(docs, vocabulary), vocabulary).collect() == []
    )
    assert with_token_counts(docs, vocabulary).collect() == []


def write_modified_vocabulary(directory: Path, **model_overrides) -> str:
    spec = json.loads(
        Path(get_tokenizer_path(BYTE_VOCABULARY)).read_text(encoding="utf-8")
    )
    (directory / "changed.json").write_text(
        json.dumps(
            spec | {"added_tokens": [], "model": spec["model"] | model_overrides}
        )
    )
    return str(directory / "changed.json")


def test_single_token_fast_path_excludes_tokens_unreachable_by_merges(spark, tmp_path):
    ids = {
        token: token_id
        for token_id, token in enumerate([*build_byte_alphabet(), "bc", "ab", "abc"])
    }
    path = write_modified_vocabulary(
        tmp_path, vocab=ids, merges=[["b", "c"], ["a", "b"], ["ab", "c"]]
    )
    vocabulary = Vocabulary.from_file(path)
    assert {b"ab", b"bc", b"abc"} & set(
        find_single_token_strings(vocabulary).to_pylist()
    ) == {b"ab", b"bc"}
    counts_df = with_token_counts(documents(spark, ["abc"]), vocabulary)
    assert (
        counts_df.first().n_tokens
        == len(Tokenizer.from_file(path).encode("abc").ids)
        == 2
    )


def test_rejects_unsupported_tokenizer(tmp_path):
    with pytest.raises(ValueError, match="neither"):
        Vocabulary.from_file(write_modified_vocabulary(tmp_path, ignore_merges=True))
