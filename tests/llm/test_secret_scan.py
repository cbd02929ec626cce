"""Tests for secret detection and redaction. Every credential in this file is fake test data."""

import hashlib
import random
import string
import uuid

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import EDGE_CASE_TEXTS, index_by_id, documents
from tillwatch.llm.bpe import get_tokenizer_path
from tillwatch.llm.queries import BYTE_RANKS
from tillwatch.llm.secret_scan import SecretScanner, redact_secrets, with_secrets

FAKE_API_KEY = "q7Zx2LmV9bKw4TnR8cYd1GhP"
FAKE_AWS_ACCESS_KEY = "AKIA" + "MADEUP" * 2 + "1234"


@pytest.fixture
def scanner() -> SecretScanner:
    return SecretScanner(get_tokenizer_path(BYTE_RANKS))


def scan_text(scanner: SecretScanner, text: str) -> list[tuple[str, str]]:
    (secrets,) = scanner.find_all(pa.array([text]))
    return [(kind, text[start:end]) for kind, start, end in secrets]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("👩 é \"API_Key\"  : 'abc.12'", [("assign", "abc.12")]),
        ("password=12345 passwd=\t123456 \u017fecret=123456 to\u212aen=123456", []),
        ("token=token: abcdefg", []),
        ("token=token=abc", [("assign", "token=abc")]),
        (
            f"x{FAKE_AWS_ACCESS_KEY}y {FAKE_AWS_ACCESS_KEY[:-1]}",
            [("access", FAKE_AWS_ACCESS_KEY)],
        ),
        (f"{'ab1' * 8}g{'a' * 23}", [("hex", "ab1" * 8)]),
        (f"secret={'ab1' * 8}", [("assign", "ab1" * 8), ("hex", "ab1" * 8)]),
        (
            f"use {FAKE_API_KEY}. apikey={FAKE_API_KEY}",
            [("random", FAKE_API_KEY), ("assign", FAKE_API_KEY)],
        ),
        (
            f"{FAKE_AWS_ACCESS_KEY}/{FAKE_API_KEY}",
            [("access", FAKE_AWS_ACCESS_KEY), ("random", f"/{FAKE_API_KEY}")],
        ),
        (
            f"{FAKE_API_KEY}{'ab1' * 8}{FAKE_API_KEY}",
            [("random", FAKE_API_KEY), ("hex", "ab1" * 8), ("random", FAKE_API_KEY)],
        ),
        (f"AWS_XZQ_SESSION_ACCESS_TOKEN={FAKE_API_KEY}", [("assign", FAKE_API_KEY)]),
    ],
)
def test_returns_pattern_matches_in_order(scanner, text, expected):
    assert scan_text(scanner, text) == expected


@pytest.mark.parametrize(
    "letters", [string.ascii_letters + "+/", string.ascii_lowercase]
)
def test_detects_random_keys_without_a_known_pattern(scanner, letters):
    rng = random.Random(0)
    alphabet = letters + string.digits
    keys = ["".join(rng.choices(alphabet, k=rng.randint(24, 60))) for _ in range(500)]
    assert (
        sum(
            scan_text(scanner, f"with {key} in it") == [("random", key)] for key in keys
        )
        >= 490
    )


@pytest.mark.parametrize("letters", [string.ascii_lowercase, string.ascii_uppercase])
def test_single_case_random_keys_are_not_mistaken_for_identifiers(scanner, letters):
    keys = ["".join(random.Random(seed).choices(letters, k=32)) for seed in range(400)]
    assert (
        sum(
            scan_text(scanner, f"with {key} in it") == [("random", key)] for key in keys
        )
        >= 380
    )


def test_ignores_digests_identifiers_and_long_words(scanner):
    non_secrets = [
        hashlib.sha256(b"x").hexdigest().upper(),
        f"id={uuid.uuid5(uuid.NAMESPACE_DNS, 'x')}",
        f"--parent-request-id={uuid.uuid5(uuid.NAMESPACE_DNS, 'x')}",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        f"sha512-{FAKE_API_KEY}{FAKE_API_KEY}==",
        f"checksum: {FAKE_API_KEY}",
        f"data:image/png;base64,{FAKE_API_KEY}",
        "parseXMLHttpRequestBody2",
        "MAX_RETRY_COUNT_PER_XZQ_HOST",
        "/usr/lib/x86_64-linux-gnu/libz3/v2",
        "Donaudampfschifffahrtsgesellschaft",
        "2024-09-04T12-30-00Z_backup",
        "=" * 80,
    ]
    assert [text for text in non_secrets if scan_text(scanner, text)] == []


@pytest.mark.parametrize(
    "piece", ["-", "_", "-=", "a-", "a_b/", "+--", "sha1-", "Ab", "token ", " "]
)
@pytest.mark.parametrize("repeats", [80, 50_000])
def test_ignores_separator_lines_and_repeated_patterns(scanner, piece, repeats):
    assert scan_text(scanner, f"Title\n{piece * repeats}\n{FAKE_API_KEY}") == [
        ("random", FAKE_API_KEY)
    ]


def test_scans_edge_case_and_long_texts_without_truncation(spark, scanner):
    texts = [
        *EDGE_CASE_TEXTS,
        "é word " * 200_000 + FAKE_API_KEY,
        "AaBb" * 50_000 + "1a2",
    ]
    rows = index_by_id(
        with_secrets(
            documents(spark, texts).withColumn("secrets", lit(1)), scanner
        ).drop("text")
    )
    assert [rows[doc_id].secrets for doc_id in range(len(EDGE_CASE_TEXTS))] == [
        []
    ] * len(EDGE_CASE_TEXTS)
    assert rows[len(EDGE_CASE_TEXTS)].secrets == [
        ("random", 1_400_000, 1_400_000 + len(FAKE_API_KEY))
    ]


def test_redaction_changes_only_secrets(spark, scanner):
    texts = [f"é secret=x{'ab1' * 8}z, {FAKE_API_KEY}.", "clean", "clean", None]
    docs_df = documents(spark, texts, [None, 1, 1, 2]).withColumns(
        {"n_chars": lit(-1), "secrets": lit(0)}
    )
    assert sorted(
        map(tuple, redact_secrets(docs_df, scanner, "#").collect()),
        key=lambda row: row[0] or 0,
    ) == [
        (None, "é secret=#, #.", 14, 0),
        (1, "clean", -1, 0),
        (1, "clean", -1, 0),
        (2, None, -1, 0),
    ]


def test_empty_table(spark, scanner):
    assert (
        with_secrets(redact_secrets(documents(spark, []), scanner), scanner).collect()
        == []
    )
