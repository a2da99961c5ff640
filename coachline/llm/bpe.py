"""Vectorized byte-pair encoding (BPE) of a batch of texts, using rank-synchronous array merging.

The batch's unique pre-tokens are stored in one ragged array of symbols. In each iteration, every pre-token merges
all occurrences of its lowest-ranked pair, and those with no merges left are removed from the array. The final
symbols are the tokens, which exactly match the ``tokenizers`` library's output with no special tokens added.
"""

from __future__ import annotations

import json
import os
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, Tokenizer, normalizers

from coachline.llm.arrays import (
    lengths_to_offsets,
    slice_by_cost,
    concat_ranges,
    row_sums,
    is_run_start,
)
from coachline.llm.texts import get_bytes_and_offsets, cut

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# The normalizers and split pattern expected in the file of a tokenizer with an end-of-word suffix.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Suffixes that form a pre-token with the preceding apostrophe, in both tokenizer types.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Bytes that map to their own code point in the vocabulary. The rest map to consecutive code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Latin, Cyrillic, punctuation, kana, ideographs and Hangul for which normalization is just lowercasing.
_PLAIN_CHARACTERS = "\\x00-\u012f\u0131-\u024f\u0400-\u045f\u2010-\u2027\u3041-\u3096\u4e00-\u9fff\uac00-\ud7a3"

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_NO_MERGE = np.iinfo(np.int32).max
_SYMBOLS_PER_BATCH = 2**17


class UnsupportedTokenizerError(ValueError):
    """The tokenizer is neither plain byte-level BPE nor lower-cased BPE with word ends."""


def read_tokenizer(path: str) -> str:
    """Read the JSON text of a ``tokenizers`` file. A bare file name is resolved against ``$TOKENIZER_DIR``."""
    if os.path.dirname(path):
        return Path(path).read_text(encoding="utf-8")
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise FileNotFoundError(
            f"Give the full path of {path}, or name its folder in {TOKENIZER_DIR_ENV_VAR}."
        )
    return Path(os.environ[TOKENIZER_DIR_ENV_VAR], path).read_text(encoding="utf-8")


class ArrayTokenizer:
    """A byte-level or end-of-word BPE tokenizer loaded from JSON. Special tokens in the input are never split."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab = spec["model"].get("vocab")
        word_suffix = _get_end_of_word_suffix(spec)
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        ]
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE]
        alphabet = [
            chr(byte if byte in _PRINTABLE else 0x100 + non_printable.index(byte))
            for byte in range(256)
        ]
        self._symbol = np.array([vocab[char] for char in alphabet], np.int32)
        self._last_symbol = np.array(
            [vocab[char + word_suffix] for char in alphabet], np.int32
        )
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], dtype=np.int64
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        self._specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._normalizer = (
            Tokenizer.from_str(tokenizer_json).normalizer if word_suffix else None
        )
        self._kinds = _build_char_class_table()

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        _, lengths, indices, pre_tokens_per_text = self._tokenize(texts)
        return row_sums(lengths[indices], pre_tokens_per_text)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        ids, lengths, indices, pre_tokens_per_text = self._tokenize(texts)
        packed_ids = cut(
            ids.view(np.uint8), 4 * lengths_to_offsets(lengths), pa.large_binary()
        ).take(indices)
        return get_bytes_and_offsets(packed_ids)[0].view(np.int32), row_sums(
            lengths[indices], pre_tokens_per_text
        )

    def _tokenize(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return two ragged arrays: the token ids of each unique pre-token, and the pre-token indices of each text."""
        is_special, parts_per_text = np.zeros(len(texts), bool), np.ones(
            len(texts), np.int64
        )
        pattern = "|".join(
            map(re.escape, sorted(self._specials, key=len, reverse=True))
        )
        if pattern and pc.any(pc.match_substring_regex(texts, pattern)).as_py():
            parts = [re.split(f"({pattern})", text) for text in texts.to_pylist()]
            texts = pa.array(
                [part for text_parts in parts for part in text_parts], pa.large_string()
            )
            parts_per_text = np.fromiter(map(len, parts), np.int64)
            is_special = concat_ranges(0, parts_per_text) % 2 == 1
        special_ids = np.array(
            [self._specials[part] for part in texts.filter(is_special).to_pylist()],
            np.int32,
        )
        pre_tokens, counts = self._split(
            pc.if_else(is_special, "", texts) if len(special_ids) else texts
        )
        pre_tokens = pre_tokens.dictionary_encode()
        byte_lengths = pc.binary_length(pre_tokens.dictionary).to_numpy()
        merged = [
            self._merge(pre_tokens.dictionary[rows])
            for rows in slice_by_cost(byte_lengths, _SYMBOLS_PER_BATCH)
        ]
        ids, lengths = map(
            np.concatenate,
            zip(*merged, (special_ids, np.ones(len(special_ids), np.int64))),
        )
        special_positions = lengths_to_offsets(counts)[:-1][is_special]
        indices = np.insert(
            pre_tokens.indices.to_numpy(),
            special_positions,
            np.arange(len(byte_lengths), len(lengths)),
        )
        return ids, lengths, indices, row_sums(counts + is_special, parts_per_text)

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all pre-tokens and their count per text. Most splits occur where the character class changes."""
        has_word_suffix = self._normalizer is not None
        data, text_offsets = get_bytes_and_offsets(
            self._normalize(texts) if has_word_suffix else texts
        )
        char_classes = self._kinds_of(data)
        is_boundary = np.zeros(len(data) + 3, bool)
        is_boundary[text_offsets] = True
        is_start = is_boundary[:-2] | np.append(is_run_start(char_classes), True)
        if has_word_suffix:
            is_start[:-1] |= (char_classes == _NUMBER) & (data & 0xC0 != 0x80)
        else:
            # The last whitespace character before a word is its own pre-token, or joins the word if it is U+0020.
            last_spaces = np.flatnonzero(
                (char_classes == _SPACE) & is_start[1:] & ~is_boundary[1:-2]
            )
            is_start[last_spaces + 1] = data[last_spaces] != 0x20
            for _ in range(2):
                last_spaces -= data[last_spaces] & 0xC0 == 0x80
            is_start[last_spaces] = True
        apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(suffix, 1):
                matches = matches[
                    (data.take(matches + offset, mode="clip") == byte)
                    & ~is_boundary[matches + offset]
                ]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        splits = np.flatnonzero(is_start)
        if not has_word_suffix:
            return cut(data, splits), np.diff(np.searchsorted(splits, text_offsets))
        non_space = char_classes[splits[:-1]] != _SPACE
        return cut(data, splits).filter(non_space), np.diff(
            np.searchsorted(splits[:-1][non_space], text_offsets)
        )

    def _normalize(self, texts: pa.Array) -> pa.Array:
        needs_normalizer = pc.match_substring_regex(texts, f"[^{_PLAIN_CHARACTERS}]")
        normalized = [
            self._normalizer.normalize_str(text)
            for text in texts.filter(needs_normalizer).to_pylist()
        ]
        return pc.replace_with_mask(
            pc.utf8_lower(texts),
            needs_normalizer,
            pa.array(normalized, pa.large_string()),
        )

    def _kinds_of(self, data: np.ndarray) -> np.ndarray:
        """Return, for each UTF-8 byte, the class of the character it belongs to."""
        char_classes = np.frombuffer(
            bytearray(data).translate(self._kinds[:256].tobytes()), np.uint8
        )
        non_ascii = np.flatnonzero(data > 0x7F)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        char_classes[non_ascii] = self._kinds[code_points][
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return char_classes

    def _merge(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Merge pre-tokens into a ragged array of token ids. ``ranks[i]`` is the merge rank of symbols i and i + 1."""
        data, byte_offsets = get_bytes_and_offsets(pre_tokens)
        symbols = self._symbol[data]
        lengths = np.diff(byte_offsets)
        active = np.arange(len(pre_tokens))
        symbols[byte_offsets[1:] - 1] = self._last_symbol[data[byte_offsets[1:] - 1]]
        token_ids, counts = symbols.copy(), lengths.copy()
        ranks = self._rank(symbols, np.roll(symbols, -1))
        while len(active):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            done = min_ranks == _NO_MERGE
            row_indices = np.repeat(np.arange(len(active)), lengths)
            keep_mask = ~done[row_indices]
            counts[active[done]] = lengths[done]
            token_ids[concat_ranges(byte_offsets[active[done]], lengths[done])] = (
                symbols[~keep_mask]
            )
            left = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == min_ranks[row_indices]))
            )
            symbols[left], ranks[left], keep_mask[left + 1] = (
                self._merged[ranks[left]],
                -1,
                False,
            )
            active = active[~done]
            lengths = (lengths - np.bincount(row_indices[left], minlength=len(done)))[
                ~done
            ]
            keep_indices = np.flatnonzero(keep_mask)
            symbols = symbols[keep_indices]
            ranks = ranks[keep_indices]
            merged = np.flatnonzero(ranks < 0)
            stale = np.concatenate([merged - 1, merged])
            ranks[stale] = self._rank(
                symbols[stale], symbols.take(stale + 1, mode="clip")
            )
        return token_ids[concat_ranges(byte_offsets[:-1], counts)], counts

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        # get_indexer returns -1 for an unknown pair, which the bitmask turns into the highest rank, _NO_MERGE.
        return (
            self._pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
                np.int32
            )
            & _NO_MERGE
        )


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in "aaaa"), starting with the leftmost."""
    indices = np.arange(len(positions))
    run_starts = np.maximum.accumulate(
        np.where(is_run_start(positions - indices), indices, 0)
    )
    return positions[(indices - run_starts) & 1 == 0]


def _build_char_class_table() -> np.ndarray:
    """Map each code point to its character class, using ``tokenizers`` regexes because Unicode versions differ."""
    all_chars = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    char_classes = np.full(0x110000, _OTHER, np.uint8)
    candidate_chars = normalizers.Replace(Regex(r"[^\p{L}\p{N}\s]+"), "").normalize_str(
        all_chars
    )
    for char_class, pattern in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_SPACE, r"\S+"),
    ):
        members = normalizers.Replace(Regex(pattern), "").normalize_str(candidate_chars)
        char_classes[np.frombuffer(members.encode("utf-32-le"), "<u4")] = char_class
    return char_classes


def _get_end_of_word_suffix(spec: dict) -> str:
    """Validate the tokenizer spec and return its end-of-word suffix, which is empty for byte-level BPE."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    *preceding_steps, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    unsupported_options.append(byte_level.get("add_prefix_space"))
    for token in spec["added_tokens"]:
        unsupported_options += [
            token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
    if (
        model["type"] == "BPE"
        and byte_level.get("type") == "ByteLevel"
        and not any(unsupported_options)
    ):
        word_suffix = model.get("end_of_word_suffix") or ""
        uses_regex = byte_level.get("use_regex", True)
        if uses_regex and not (word_suffix or preceding_steps or spec["normalizer"]):
            return ""
        split = {
            "type": "Split",
            "pattern": {"Regex": _WORD_SPLIT_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
        normalizer = {"type": "Sequence", "normalizers": _WORD_NORMALIZERS}
        if (
            word_suffix
            and not uses_regex
            and preceding_steps == [split]
            and spec["normalizer"] == normalizer
        ):
            return word_suffix
    raise UnsupportedTokenizerError(UnsupportedTokenizerError.__doc__)
