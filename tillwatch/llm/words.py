"""Word splitting and hashing for batches of UTF-8 texts."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers

from tillwatch.llm.arrays import Ragged, sliding_uint64, splitmix64, concat_ranges

OTHER, SPACE, DIGIT, LETTER, _MARK = range(5)

# Classify characters with the tokenizers library's regex engine, so that this module uses the same Unicode version.
_CHAR_CLASS_REMOVERS = {
    char_class: normalizers.Replace(Regex(pattern), "")
    for char_class, pattern in ((SPACE, r"\s"), (DIGIT, r"\p{N}"), (LETTER, r"\p{L}"))
}
_MARK_REMOVER = normalizers.Replace(Regex(r"\p{M}"), "")
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]``."""
    packed = sliding_uint64(data)
    lengths = ends - starts
    hashes = splitmix64(
        packed[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    chunk_counts = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, chunk_counts)
    offsets = 8 * concat_ranges(1, chunk_counts)
    tail_chunks = (
        packed[starts[span_indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - offsets, 8)]
    )
    hashes[long_spans] += Ragged.of_lengths(
        splitmix64(tail_chunks ^ splitmix64(offsets)), chunk_counts
    ).sums()
    return hashes


def hash_strings(strings: pa.Array) -> np.ndarray:
    utf8_bytes = Ragged.from_strings(strings)
    return hash_spans(
        utf8_bytes.values, utf8_bytes.offsets[:-1], utf8_bytes.offsets[1:]
    )


@dataclass(frozen=True)
class WordSpans:
    """Sorted, non-overlapping byte ranges in a batch of texts."""

    texts: Ragged
    starts: np.ndarray
    ends: np.ndarray

    def per_text(self, values: np.ndarray) -> Ragged:
        """Group per-word values into one row per text."""
        return Ragged(values, np.searchsorted(self.starts, self.texts.offsets))

    def hashes(self) -> Ragged:
        return self.per_text(hash_spans(self.texts.values, self.starts, self.ends))

    def distinct(self) -> tuple[pa.Array, Ragged]:
        """Return the distinct words and each text as indices into them, so each word is processed once per batch."""
        bounds = np.zeros(2 * len(self.starts) + 1, np.int64)
        bounds[1::2], bounds[2::2] = self.starts, self.ends
        gaps_and_words = Ragged(self.texts.values, bounds).to_binary()
        encoded = gaps_and_words.take(
            np.arange(1, len(gaps_and_words), 2)
        ).dictionary_encode()
        return encoded.dictionary.view(pa.string()), self.per_text(
            encoded.indices.to_numpy()
        )


def split_words(texts: Ragged, word_mask: np.ndarray) -> WordSpans:
    """Return the maximal runs of bytes selected by ``word_mask``. Words never cross text boundaries."""
    is_continuation = np.zeros(len(word_mask) + 1, bool)
    is_continuation[1:-1] = word_mask[1:] & word_mask[:-1]
    is_continuation[texts.offsets] = False
    return WordSpans(
        texts,
        np.flatnonzero(word_mask & ~is_continuation[:-1]),
        np.flatnonzero(word_mask & ~is_continuation[1:]) + 1,
    )


def _translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def split_on_separators(texts: pa.Array, separators: bytes) -> WordSpans:
    """Lowercase ASCII letters and split the texts on the given ASCII separators."""
    utf8_bytes = Ragged.from_strings(texts)
    lowercased = _translate_bytes(utf8_bytes.values, bytes(range(256)).lower())
    word_mask = _translate_bytes(
        lowercased, bytes(byte not in separators for byte in range(256))
    ).view(bool)
    return split_words(Ragged(lowercased, utf8_bytes.offsets), word_mask)


@cache
def _classify_character(character: str) -> int:
    return next(
        (
            char_class
            for char_class, remover in _CHAR_CLASS_REMOVERS.items()
            if not remover.normalize_str(character)
        ),
        OTHER,
    )


def classify_characters(
    texts: Ragged, classify: Callable[[str], int] = _classify_character
) -> np.ndarray:
    """Label each byte with the class of its character: ``LETTER``, ``DIGIT``, ``SPACE`` or ``OTHER``."""
    data = texts.values
    classes = _translate_bytes(data, bytes(classify(chr(byte)) for byte in range(256)))
    lead_offsets = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    characters, char_indices = WordSpans(
        texts, lead_offsets, lead_offsets + widths
    ).distinct()
    char_classes = np.array(
        [classify(character) for character in characters.to_pylist()], np.uint8
    )
    classes[concat_ranges(lead_offsets, widths)] = np.repeat(
        char_classes[char_indices.values], widths
    )
    return classes


@cache
def _classify_character_or_mark(character: str) -> int:
    return (
        _classify_character(character)
        if _MARK_REMOVER.normalize_str(character)
        else _MARK
    )


def split_unicode_words(texts: pa.Array, min_class: int) -> WordSpans:
    """Split lowercased texts into runs of letters, or of letters and digits if ``min_class`` is ``DIGIT``.

    Combining marks stay with their base character: many scripts use them for vowels, and any accent may be one.
    """
    lowercased = Ragged.from_strings(pc.utf8_lower(texts))
    classes = classify_characters(lowercased, _classify_character_or_mark)
    if _MARK in classes:
        marks = split_words(lowercased, classes == _MARK)
        base_classes = np.where(
            np.isin(marks.starts, lowercased.offsets), OTHER, classes[marks.starts - 1]
        )
        classes[classes == _MARK] = np.repeat(base_classes, marks.ends - marks.starts)
    return split_words(lowercased, classes >= min_class)
