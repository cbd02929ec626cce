"""Byte-pair encoding (BPE) with pre-tokenization and merging that exactly match the tokenizers library."""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import normalizers

from tillwatch.llm.arrays import Ragged, changes, lengths_to_offsets, run_offsets
from tillwatch.llm.words import DIGIT, SPACE, WordSpans, classify_characters

# Suffixes that form a separate pre-token together with a preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# The split pattern and the normalizer and pre-tokenizer steps required of a tokenizer with an end-of-word suffix.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_STEPS = ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]

_NORMALIZER = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
# Text with only Latin letters and common punctuation is already NFC, and Python lowercases it as the library does.
_NON_LATIN_PATTERN = re.compile(r"[^\x00-\u02ff\u2010-\u2027]")
_MAX_MATRIX_WORD_LENGTH = 40


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def build_byte_alphabet() -> list[str]:
    """Return the vocabulary character for each byte: itself if visible, else the next unused one from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _pre_tokenize(texts: Ragged, has_word_suffix: bool) -> WordSpans:
    """Split texts into contractions and runs of letters, digits or other symbols.

    With an end-of-word suffix, each digit is a separate pre-token and whitespace is dropped. Otherwise whitespace also
    forms runs, but the last whitespace character before other text is split off: a space is prepended to the next run,
    and any other character becomes its own pre-token.
    """
    data = texts.values
    char_classes = classify_characters(texts)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[texts.offsets] = True
    is_split = is_text_boundary.copy()
    is_split[1:-1] |= char_classes[1:] != char_classes[:-1]
    if has_word_suffix:
        is_split[:-1] |= (char_classes == DIGIT) & (data & 0xC0 != 0x80)
    else:
        last_whitespace = np.flatnonzero(
            (char_classes == SPACE) & is_split[1:] & ~is_text_boundary[1:]
        )
        is_split[last_whitespace[data[last_whitespace] == ord(" ")] + 1] = False
        while (is_continuation_byte := data[last_whitespace] & 0xC0 == 0x80).any():
            last_whitespace -= is_continuation_byte
        is_split[last_whitespace] = True
    apostrophes = np.flatnonzero((data == ord("'")) & is_split[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_split[matches + 1], is_split[matches + 1 + len(suffix)] = False, True
    bounds = np.flatnonzero(is_split)
    selected = (
        np.flatnonzero(char_classes[bounds[:-1]] != SPACE)
        if has_word_suffix
        else slice(None)
    )
    return WordSpans(texts, bounds[:-1][selected], bounds[1:][selected])


def _is_supported(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizer = config["normalizer"] or {}
    if model["type"] != "BPE" or any(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    ):
        return False
    unsupported_options = ("single_word", "lstrip", "rstrip", "normalized")
    if any(
        token[option]
        for token in config["added_tokens"]
        for option in unsupported_options
    ):
        return False
    if model["end_of_word_suffix"]:
        steps = normalizer.get("normalizers", []) + pre_tokenizer.get(
            "pretokenizers", []
        )
        return [step["type"] for step in steps] == _WORD_STEPS and steps[3][
            "pattern"
        ] == {"Regex": _WORD_PATTERN}
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    return is_byte_level and not normalizer


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary and its merge rules.

    Supports plain byte-level BPE, which preserves whitespace, and BPE with an end-of-word suffix, which lowercases text
    and drops whitespace.
    """

    tokens: pa.Array
    specials: dict[str, int]
    word_ends: bool
    decodes_bytes: bool
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    pairs_by_rank: pd.Index
    merged_by_rank: np.ndarray

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a JSON file saved by the tokenizers library, ignoring its truncation and padding settings."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        decoder = config["decoder"] and config["decoder"]["type"]
        if not _is_supported(config) or decoder not in (None, "ByteLevel"):
            raise ValueError(
                f"{path} is neither a plain byte-level BPE nor a lower-case BPE with word ends"
            )
        vocab = config["model"]["vocab"]
        suffix = config["model"]["end_of_word_suffix"] or ""
        specials = {token["content"]: token["id"] for token in config["added_tokens"]}
        id_to_token = {
            token_id: token for token, token_id in (vocab | specials).items()
        }
        merges = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in config["model"]["merges"]
        )
        pairs, merged_ids = zip(
            *(
                (vocab[left] << 32 | vocab[right], vocab[left + right])
                for left, right in merges
            )
        )
        return cls(
            tokens=pa.array(
                [
                    id_to_token.get(token_id, "")
                    for token_id in range(max(id_to_token) + 1)
                ]
            ),
            specials=specials,
            word_ends=bool(suffix),
            decodes_bytes=bool(decoder),
            byte_ids=np.array(
                [vocab[char] for char in build_byte_alphabet()], np.int32
            ),
            last_byte_ids=np.array(
                [vocab[char + suffix] for char in build_byte_alphabet()], np.int32
            ),
            pairs_by_rank=pd.Index(pairs),
            merged_by_rank=np.array(merged_ids, np.int32),
        )

    @cached_property
    def token_bytes(self) -> Ragged:
        """The byte sequence for each token id."""
        char_to_byte = {
            ord(char): byte for byte, char in enumerate(build_byte_alphabet())
        }
        byte_strings = [
            (
                token.encode()
                if token in self.specials
                else token.translate(char_to_byte).encode("latin-1")
            )
            for token in self.tokens.to_pylist()
        ]
        return Ragged.from_strings(pa.array(byte_strings))

    @cached_property
    def _joins(self) -> np.ndarray:
        """A lookup table of whether two bytes are adjacent in any token."""
        token_bytes = self.token_bytes
        is_adjacent = np.zeros((256, 256), bool)
        right_positions = np.flatnonzero(~changes(token_bytes.owners))
        is_adjacent[
            token_bytes.values[right_positions - 1], token_bytes.values[right_positions]
        ] = True
        return is_adjacent

    def _normalized(self, text: str) -> str:
        if not self.word_ends:
            return text
        return (
            text.lower()
            if text.isascii() or not _NON_LATIN_PATTERN.search(text)
            else _NORMALIZER.normalize_str(text)
        )

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, Ragged]:
        """Return the distinct pre-tokens and each text as indices into them. Special tokens are indexed after them."""
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, sorted(self.specials, reverse=True))) or '(?!)'})"
        )
        split_texts = [special_pattern.split(text) for text in texts.to_pylist()]
        segments = pa.array(
            [self._normalized(part) for parts in split_texts for part in parts[::2]],
            pa.large_string(),
        )
        words, word_indices = _pre_tokenize(
            Ragged.from_strings(segments), self.word_ends
        ).distinct()

        special_to_index = {
            token: index for index, token in enumerate(self.specials, len(words))
        }
        special_offsets = lengths_to_offsets([len(parts) // 2 for parts in split_texts])
        segment_offsets = special_offsets + np.arange(len(special_offsets))
        special_indices = [
            special_to_index[token] for parts in split_texts for token in parts[1::2]
        ]
        values = np.insert(
            word_indices.values,
            np.delete(word_indices.offsets, segment_offsets),
            special_indices,
        )
        return words, Ragged(
            values, word_indices.offsets[segment_offsets] + special_offsets
        )

    def encode(
        self, texts: pa.Array, encode_words: Callable[[pa.Array], Ragged]
    ) -> Ragged:
        """Encode texts as token ids, using ``encode_words`` to encode their distinct pre-tokens."""
        words, word_indices = self.pre_tokens(texts)
        special_ids = Ragged(
            np.array(list(self.specials.values()), np.int32),
            np.arange(len(self.specials) + 1),
        )
        ids = Ragged.stack(encode_words(words), special_ids).take(word_indices.values)
        return Ragged(ids.values, ids.offsets[word_indices.offsets])

    def merge(self, words: Ragged) -> Ragged:
        """Encode pre-tokens as token ids by merging the leftmost lowest-rank pair in each until no merge applies.

        A merge cannot span two bytes that are never adjacent in a token, so words are first split at those points. This
        breaks up the long runs found in scripts written without spaces.
        """
        data = words.values
        symbols = self.byte_ids[words.values]
        symbols[words.offsets[1:] - 1] = self.last_byte_ids[data[words.offsets[1:] - 1]]
        is_piece_start = ~self._joins[np.roll(data, 1), data]
        is_piece_start[words.offsets[:-1]] = True
        bounds = run_offsets(is_piece_start)
        ids = self._merge_pieces(Ragged(symbols, bounds))
        return Ragged(ids.values, ids.offsets[np.searchsorted(bounds, words.offsets)])

    def _merge_pieces(self, pieces: Ragged) -> Ragged:
        """Apply BPE merges to all pieces, batching those of equal length into a matrix.

        Each iteration applies one merge per row, and the shortened rows join the batch for the next smaller length.
        Long pieces would need many iterations on their own, so they are merged with a heap instead.
        """
        lengths = pieces.lengths
        output_rows = []
        output_ids = []
        for row in np.flatnonzero(lengths > _MAX_MATRIX_WORD_LENGTH):
            output_ids.append(self._merge_long(pieces[row].tolist()))
            output_rows.append(np.full(len(output_ids[-1]), row))

        max_width = int(np.clip(lengths.max(initial=0), 1, _MAX_MATRIX_WORD_LENGTH))
        rows = np.empty(0, int)
        ids = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width), np.uint32)
        no_merge_rank = len(self.merged_by_rank)
        for width in range(max_width, 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            new_ids = pieces.values[pieces.offsets[new_rows, None] + np.arange(width)]
            new_ranks = np.full(new_ids.shape, no_merge_rank, np.uint32)
            new_ranks[:, :-1] = self._ranks(new_ids[:, :-1], new_ids[:, 1:])
            rows, ids, ranks = map(
                np.concatenate, ((rows, new_rows), (ids, new_ids), (ranks, new_ranks))
            )

            columns = ranks.argmin(axis=1)
            cells = columns + np.arange(len(rows)) * width
            can_merge = ranks.ravel()[cells] < no_merge_rank
            output_rows.append(np.repeat(rows[~can_merge], width))
            output_ids.append(ids[~can_merge].ravel())

            rows = rows[can_merge]
            columns = columns[can_merge]
            cells = cells[can_merge]
            ids = ids.ravel()
            ranks = ranks.ravel()
            keep_mask = np.repeat(can_merge, width)
            ids[cells], ranks[cells], keep_mask[cells + 1] = (
                self.merged_by_rank[ranks[cells]],
                no_merge_rank,
                False,
            )
            cells_with_prev = cells[columns > 0]
            cells_with_next = cells[columns < width - 2]
            ranks[cells_with_prev - 1] = self._ranks(
                ids[cells_with_prev - 1], ids[cells_with_prev]
            )
            ranks[cells_with_next] = self._ranks(
                ids[cells_with_next], ids[cells_with_next + 2]
            )
            ids = ids[keep_mask].reshape(len(rows), width - 1)
            ranks = ranks[keep_mask].reshape(len(rows), width - 1)
        return Ragged.of_owners(
            np.concatenate(output_ids), np.concatenate(output_rows), len(pieces)
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or the maximum uint32 value for pairs with no merge rule."""
        pairs = left.astype(np.int64) << 32 | right
        return (
            self.pairs_by_rank.get_indexer(pairs.ravel())
            .astype(np.uint32)
            .reshape(pairs.shape)
        )

    @cached_property
    def _rank_of(self) -> dict[tuple[int, int], int]:
        return {
            divmod(pair, 1 << 32): rank for rank, pair in enumerate(self.pairs_by_rank)
        }

    def _merge_long(self, symbols: list[int]) -> np.ndarray:
        ids = [None, *symbols, None]
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = list(range(1, len(ids) + 1))
        heap = []

        def get_rank(position: int) -> int | None:
            return self._rank_of.get((ids[position], ids[next_pos[position]]))

        def push_candidate(position: int) -> None:
            if (rank := get_rank(position)) is not None:
                heapq.heappush(heap, (rank, position))

        for position in range(1, len(symbols)):
            push_candidate(position)
        while heap:
            rank, position = heapq.heappop(heap)
            if rank == get_rank(position):
                right_pos = next_pos[position]
                ids[position], ids[right_pos] = int(self.merged_by_rank[rank]), None
                next_pos[position], prev_pos[next_pos[right_pos]] = (
                    next_pos[right_pos],
                    position,
                )
                push_candidate(prev_pos[position])
                push_candidate(position)
        return np.array([symbol for symbol in ids if symbol is not None], np.int32)
