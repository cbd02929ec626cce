"""Secret detection using known regex patterns and the poor BPE compression ratio of random strings."""

import base64
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length

from tillwatch.llm.batches import make_batched_udf
from tillwatch.llm.frames import temp_column_name, sanitized_text

# Maps each kind of secret to a regex whose last group captures the secret, and the secret's minimum length.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
RANDOM_KIND = "random"

# Pre-tokenization regex that the tiktoken vocabularies apply before BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_COMPILED_PATTERNS = {
    kind: re.compile(pattern, re.ASCII)
    for kind, (pattern, _) in SECRET_PATTERNS.items()
}
# Formats that look random but are not secrets: MD5 to SHA-512 digests, integrity hashes, UUIDs and ULIDs.
# The prefix must match unambiguously, or a line of dashes would cause catastrophic backtracking.
_BENIGN_FORMAT_RE = re.compile(
    r"""(?:[A-Za-z]{0,32}[=/_-]){0,16}
        (?: [0-9a-fA-F]{32} | [0-9a-fA-F]{40} | [0-9a-fA-F]{56} | [0-9a-fA-F]{64} | [0-9a-fA-F]{96} | [0-9a-fA-F]{128}
          | sha(?:1|256|384|512)[=-][A-Za-z0-9+/_-]+=*
          | [0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}
          | [0-7][0-9A-HJKMNP-TV-Z]{25} )""",
    re.VERBOSE,
)
# Prefixes that mark the following string as a digest or embedded data.
_BENIGN_PREFIX_RE = re.compile(
    r"""(?:(?:md5|sha-?\d+|checksum|digest|etag)["']?[ :=]+["']?|;base64,)\Z""",
    re.IGNORECASE,
)
# One part of an identifier or path: a word, a number or both, or words in camel case.
_IDENTIFIER_PART_RE = re.compile(
    r"[A-Z]*\d*|\d+[A-Za-z]{1,2}\d*|[A-Z]?[a-z]*\d*(?:[A-Z]{1,5}[a-z]{2,}\d*)*[A-Z]{0,4}"
)
# Shorter parts may be abbreviations, which tokenize as poorly as random strings.
_LONG_PART_LENGTH = 16
_SECRETS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class SecretScanner:
    """Detects ``SECRET_PATTERNS`` matches and strings with an unusually low character-to-token ratio.

    Prose and code average about four characters per token, while random strings average fewer than two. A run of at
    least ``min_length`` key characters outside the pattern matches is classified as ``random`` if its ratio is below
    ``max_chars_per_token`` using the BPE ranks in ``vocabulary_path``, and it is not a known digest or an identifier.
    A string is an identifier if all its parts look like names and the long parts also tokenize like words.

    An assignment's span covers only the value, the part to redact. With ``whole_matches`` it starts at the keyword.
    """

    def __init__(
        self,
        vocabulary_path: str,
        min_length: int = 20,
        max_chars_per_token: float = 1.9,
        whole_matches: bool = False,
    ) -> None:
        self.max_chars_per_token = max_chars_per_token
        self.whole_matches = whole_matches
        self._ranks = Path(vocabulary_path).read_bytes()
        self._candidate = re.compile(f"[A-Za-z0-9+/_=-]{{{min_length},}}")

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        lines = map(bytes.split, self._ranks.splitlines())
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }
        return tiktoken.Encoding(
            "secret-scan",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def _takes_many_tokens(self, candidate: str) -> bool:
        # Encode in chunks: BPE merging is slow on very long strings, and occasional splits barely affect the ratio.
        num_tokens = sum(
            len(self._encoding.encode_ordinary(candidate[i : i + 1024]))
            for i in range(0, len(candidate), 1024)
        )
        return len(candidate) < self.max_chars_per_token * num_tokens

    def _is_name_part(self, part: str) -> bool:
        return bool(_IDENTIFIER_PART_RE.fullmatch(part)) and (
            len(part) < _LONG_PART_LENGTH or not self._takes_many_tokens(part)
        )

    def _is_random(self, candidate: str) -> bool:
        is_benign = _BENIGN_FORMAT_RE.fullmatch(candidate) or all(
            map(self._is_name_part, re.split("[+/_=-]", candidate))
        )
        return not is_benign and self._takes_many_tokens(candidate)

    def find(self, text: str) -> list[tuple[str, int, int]]:
        """Return ``(kind, start, end)`` for each secret, sorted by start and then by ``SECRET_PATTERNS`` order."""
        matches = [
            (kind, match)
            for kind, (_, min_length) in SECRET_PATTERNS.items()
            for match in _COMPILED_PATTERNS[kind].finditer(text)
            if len(match[1]) >= min_length
        ]
        findings = [
            (kind, *match.span(0 if self.whole_matches else 1))
            for kind, match in matches
        ]
        cursor = 0
        for match_start, match_end in [
            *sorted(match.span(1) for _, match in matches),
            (len(text), len(text)),
        ]:
            for start, end in map(
                re.Match.span, self._candidate.finditer(text, cursor, match_start)
            ):
                if not _BENIGN_PREFIX_RE.search(
                    text, max(0, start - 16), start
                ) and self._is_random(text[start:end]):
                    findings.append((RANDOM_KIND, start, end))
            cursor = max(cursor, match_end)
        return sorted(findings, key=lambda secret: secret[1])

    def find_all(self, texts: pa.Array) -> Iterator[list[tuple[str, int, int]]]:
        """Yield the ``find`` results for each text, using a single-pass regex prefilter to skip most texts."""
        prefilter_pattern = "|".join(
            [
                self._candidate.pattern,
                *(pattern for pattern, _ in SECRET_PATTERNS.values()),
            ]
        )
        for row, has_candidate in enumerate(
            pc.match_substring_regex(texts, prefilter_pattern).to_pylist()
        ):
            yield self.find(texts[row].as_py()) if has_candidate else []


def with_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and exclusive ``end`` of each secret in ``text``.

    Offsets are in code points. Matches of different patterns may overlap. Each row is scanned independently,
    regardless of its id and without truncation. Null and empty texts have no secrets. Empty input returns no rows. An
    existing ``secrets`` column is replaced.
    """
    broadcast_scanner = docs.sparkSession.sparkContext.broadcast(scanner)

    def find_secrets(texts: pa.Array) -> pa.Array:
        return pa.array(list(broadcast_scanner.value.find_all(texts)), _SECRETS_TYPE)

    scan_udf = make_batched_udf(
        docs.sparkSession,
        find_secrets,
        "array<struct<kind: string, start: long, end: long>>",
    )
    return docs.withColumn("secrets", scan_udf(sanitized_text()))


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, merging overlapping secrets.

    If an ``n_chars`` column exists, it is updated for redacted rows. All other values, including nulls, are unchanged.
    Each row is scanned independently and without truncation, so duplicates are preserved. Empty input returns no rows.
    """
    broadcast_scanner = docs.sparkSession.sparkContext.broadcast(scanner)

    def apply_mask(text: str, secrets: list[tuple[str, int, int]]) -> str:
        segments, cursor = [], 0
        for _, start, end in secrets:
            if start >= cursor:
                segments += [text[cursor:start], mask]
            cursor = max(cursor, end)
        return "".join([*segments, text[cursor:]])

    def redact(texts: pa.Array) -> pa.Array:
        scan_results = zip(texts, broadcast_scanner.value.find_all(texts))
        return pa.array(
            [
                apply_mask(text.as_py(), secrets) if secrets else None
                for text, secrets in scan_results
            ],
            pa.string(),
        )

    redacted_col = temp_column_name()
    result = docs.withColumn(
        redacted_col,
        make_batched_udf(docs.sparkSession, redact, "string")(sanitized_text()),
    )
    if "n_chars" in docs.columns:
        new_length = length(redacted_col).cast(docs.schema["n_chars"].dataType)
        result = result.withColumn("n_chars", coalesce(new_length, "n_chars"))
    return result.withColumn("text", coalesce(redacted_col, "text")).drop(redacted_col)
