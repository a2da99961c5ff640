"""Word shingles and their MinHash LSH band keys, for a batch of texts.

Signatures come from one-permutation hashing (Li, Owen and Zhang, 2012): each shingle is hashed once, the hash
range is split into bins, and every bin keeps its minimum. An empty bin is filled by optimal densification
(Shrivastava, 2017): it probes other bins in its own fixed random order and copies the first non-empty one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coachline.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    get_row_indices,
    concat_ranges,
    row_sums,
    is_run_start,
)
from coachline.llm.texts import Words, to_struct_array

SKETCH_SCHEMA = (
    "struct<size: long, digest: struct<high: long, low: long>, buckets: array<long>>"
)


@dataclass(frozen=True)
class MinHasher:
    """Computes shingles of ``words`` words and MinHash signatures of ``bands`` times ``rows`` bins.

    Two sets with Jaccard similarity s share no bucket with a probability of about ``(1 - s ** rows) ** bands``.
    With the defaults that is 5 in a million at 0.8, and under 1 in a trillion at 0.9.
    """

    words: int = 5
    bands: int = 40
    rows: int = 6

    def shingle_sets(self, texts: pa.Array) -> pa.Array:
        """Return each text's distinct shingles as a list of 64-bit hashes."""
        shingles, sizes = self._shingles(texts)
        return _to_list_array(shingles, sizes)

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return a `SKETCH_SCHEMA` struct per text: its shingle set's size, 128-bit digest and bucket in each band."""
        shingles, sizes = self._shingles(texts)
        high, low = (
            row_sums(values, sizes).view(np.int64)
            for values in (shingles, mix64(shingles))
        )
        signatures = self.signatures(shingles, sizes[sizes > 0]) + mix64(
            np.arange(self.bands * self.rows)
        )
        buckets = mix64(signatures).reshape(-1, self.rows).sum(axis=1)
        return to_struct_array(
            size=sizes,
            digest=to_struct_array(high=high, low=low),
            buckets=_to_list_array(buckets, (sizes > 0) * self.bands),
        )

    def signatures(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute one row of densified bin minima for each sorted, non-empty set of hashes."""
        num_bins = self.bands * self.rows
        bin_ids = get_row_indices(sizes) * num_bins + (
            (shingles >> 32) * num_bins >> 32
        ).view(np.int64)
        min_indices = np.flatnonzero(is_run_start(bin_ids))
        minima = np.zeros(len(sizes) * num_bins, np.uint64)
        is_filled = np.zeros(len(sizes) * num_bins, bool)
        minima[bin_ids[min_indices]], is_filled[bin_ids[min_indices]] = (
            shingles[min_indices],
            True,
        )
        empty_bins = np.flatnonzero(~is_filled)
        for probe_offsets in self._probes:
            if not len(empty_bins):
                break
            probed_bins = empty_bins + probe_offsets[empty_bins % num_bins]
            minima[empty_bins] = minima[probed_bins]
            empty_bins = empty_bins[~is_filled[probed_bins]]
        return minima.reshape(-1, num_bins)

    @cached_property
    def _probes(self) -> np.ndarray:
        """Probe offsets: row k holds each bin's offset for attempt k. Every bin eventually probes all the others."""
        num_bins = self.bands * self.rows
        return mix64(np.arange(num_bins * num_bins)).reshape(
            num_bins, num_bins
        ).argsort(axis=0) - np.arange(num_bins)

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted shingle sets as a ragged array. A-Z are lower-cased; a too-short text yields one shingle."""
        words = Words(pc.ascii_lower(texts))
        ends = np.cumsum(words.counts)
        padding = self.words - 1
        padded = np.insert(words.hashes(), np.repeat(ends, padding), 0)
        hashes = np.zeros(len(padded) - padding, np.uint64)
        for position in range(self.words):
            hashes = (hashes ^ hashes >> 29) * GOLDEN_GAMMA + padded[
                position : position + len(hashes)
            ]
        counts = np.maximum(words.counts - padding, words.counts > 0)
        shingles = mix64(
            hashes[
                concat_ranges(
                    ends - words.counts + padding * np.arange(len(texts)), counts
                )
            ]
        )
        offsets = lengths_to_offsets(counts)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        is_distinct = is_run_start(shingles)
        is_distinct[offsets[:-1][counts > 0]] = True
        return shingles[is_distinct], row_sums(is_distinct, counts)


def _to_list_array(hashes: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), hashes.view(np.int64)
    )
