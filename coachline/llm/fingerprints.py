"""Locality-sensitive digests in the style of TLSH (Oliver et al., 2013): similar texts get similar fingerprints.

Every byte forms six triplets with the four bytes after it, and the triplets are counted in 128 hash buckets.
A digest is 36 hex-encoded bytes: a checksum, the log-scaled length, the Q1/Q3 and Q2/Q3 ratios of the bucket
counts, and two bits per bucket that encode the quartile of its count.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from coachline.llm.arrays import mix64
from coachline.llm.texts import get_bytes_and_offsets, cut, apply_text_udf

NUM_BUCKETS = 128
WINDOW_SIZE = 5
MAX_DISTANCE = 400

_HEADER_BYTES = 4
_DIGEST_BYTES = _HEADER_BYTES + NUM_BUCKETS // 4
_SHIFTS = np.array([6, 4, 2, 0], np.uint8)
_STRIDE = 2**15
# One odd multiplier per window position. A triplet's bucket is the high bits of its hashed weighted sum.
_WEIGHTS = (mix64(np.arange(WINDOW_SIZE + 1)) >> 32).astype(np.uint32) | np.uint32(1)
# Distance penalty for a bucket that differs by 0, 1, 2 or 3 quartiles.
_QUARTILE_COST = np.array([0, 1, 2, 6], np.uint8)
_HEADER_STEP_COST = 6


def fingerprint(text: Column | str) -> Column:
    """Compute the digest of each full text. Equal texts of any length get equal digests; null is treated as empty."""
    return apply_text_udf(digests, text, "string")


def digest_similarity(first: Column | str, second: Column | str) -> Column:
    """Compute digest similarity, from 1 if equal to 0 at `MAX_DISTANCE`. Null if either digest is invalid."""

    def compute_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        (left, left_valid), (right, right_valid) = _parse_digests(left), _parse_digests(
            right
        )
        return pa.array(
            1 - digest_distance(left, right) / MAX_DISTANCE,
            mask=~(left_valid & right_valid),
        )

    return F.arrow_udf(compute_similarity, "double")(first, second)


def digests(texts: pa.Array) -> pa.Array:
    """Compute the hex digest of each text in a batch."""
    data, offsets = get_bytes_and_offsets(texts)
    counts = bucket_counts(data, offsets)
    quartiles = np.sort(counts, axis=1)[:, NUM_BUCKETS // 4 - 1 : -1 : NUM_BUCKETS // 4]
    quartile_codes = (counts[:, None, :] > quartiles[:, :, None]).sum(
        axis=1, dtype=np.uint8
    )
    body = np.bitwise_or.reduce(
        quartile_codes.reshape(len(texts), -1, 4) << _SHIFTS, axis=2
    )
    checksum = mix64(counts * NUM_BUCKETS + np.arange(NUM_BUCKETS)).sum(axis=1) >> 56
    log_length = np.floor(2 * np.log2(np.diff(offsets) + 1))
    ratios = 16 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    packed = np.column_stack(
        [part.astype(np.uint8) for part in (checksum, log_length, ratios, body)]
    )
    hex_bytes = np.frombuffer(packed.tobytes().hex().encode(), np.uint8)
    return cut(hex_bytes, np.arange(len(texts) + 1) * 2 * _DIGEST_BYTES).cast(
        pa.string()
    )


def bucket_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count each text's triplets per bucket. Texts are right-padded with 0xFF, which never occurs in UTF-8."""
    num_texts = len(offsets) - 1
    pad_size = WINDOW_SIZE - 1
    padded = np.insert(data, np.repeat(offsets[1:], pad_size), 0xFF)
    # Text i is segment 2i of the padded bytes, and its padding is segment 2i + 1.
    padded_offsets = offsets + pad_size * np.arange(num_texts + 1)
    segment_offsets = np.sort(
        np.concatenate([padded_offsets, padded_offsets[1:] - pad_size])
    )
    counts = np.zeros((2 * num_texts, NUM_BUCKETS), np.int64)
    for start in range(0, len(padded) - pad_size, _STRIDE):
        stop = min(start + _STRIDE, len(padded) - pad_size)
        first_segment, last_segment = (
            np.searchsorted(segment_offsets, [start, stop - 1], "right") - 1
        )
        segment_sizes = np.diff(
            segment_offsets[first_segment : last_segment + 2].clip(start, stop)
        )
        bucket_offsets = np.repeat(
            np.arange(len(segment_sizes)) * NUM_BUCKETS, segment_sizes
        )
        chunk = padded[start : stop + pad_size].astype(np.uint32) + np.uint32(1)
        terms = [
            chunk[position : position + stop - start] * _WEIGHTS[position]
            for position in range(WINDOW_SIZE)
        ]
        for second, third in combinations(terms[1:], 2):
            hashes = terms[0] + second + third
            hashes ^= hashes >> 15
            hashes *= _WEIGHTS[-1]
            chunk_counts = np.bincount(
                bucket_offsets + (hashes >> 25),
                minlength=len(segment_sizes) * NUM_BUCKETS,
            )
            counts[first_segment : last_segment + 1] += chunk_counts.reshape(
                -1, NUM_BUCKETS
            )
    return counts[::2]


def digest_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the row-wise distance between digests, from 0 to `MAX_DISTANCE`.

    A difference of 1 in the length or a ratio may be a rounding artefact, so only larger ones are penalised heavily.
    """
    header_diffs = np.abs(
        left[:, 1:_HEADER_BYTES].astype(np.int16) - right[:, 1:_HEADER_BYTES]
    )
    header_cost = np.maximum(header_diffs, (header_diffs - 1) * _HEADER_STEP_COST).sum(
        axis=1
    ) + (left[:, 0] != right[:, 0])
    left_codes, right_codes = (
        (side[:, _HEADER_BYTES:, None] >> _SHIFTS & 3).view(np.int8)
        for side in (left, right)
    )
    return np.minimum(
        header_cost
        + _QUARTILE_COST[np.abs(left_codes - right_codes)].sum(
            axis=(1, 2), dtype=np.int64
        ),
        MAX_DISTANCE,
    )


def _parse_digests(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    is_valid = pc.match_substring_regex(
        values, f"^[0-9a-f]{{{2 * _DIGEST_BYTES}}}$"
    ).fill_null(False)
    data, _ = get_bytes_and_offsets(
        pc.if_else(is_valid, values, "00" * _DIGEST_BYTES).cast(pa.large_string())
    )
    packed = np.frombuffer(bytes.fromhex(data.tobytes().decode()), np.uint8)
    return packed.reshape(-1, _DIGEST_BYTES), is_valid.to_numpy(zero_copy_only=False)
