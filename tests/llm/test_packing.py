"""Tests for sequence packing: efficiency against sequential best-fit decreasing, and exact token round trips."""

import zlib
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from coachline.llm import jobs
from coachline.llm.bpe import read_tokenizer
from coachline.llm.packing import pack_sequences, min_sequences_needed
from tests.llm.support import EDGE_CASE_DOCUMENTS
from tests.support import read_rows


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def validate_and_count_sequences(packed, capacity):
    """Assert that sequences have consecutive IDs from 0 and no internal gaps or overflow, then return their count."""
    packed = packed.sort_values(["sequence_id", "offset"])
    end_offsets = packed.groupby("sequence_id").length.cumsum()
    assert (
        packed.offset + packed.length == end_offsets
    ).all() and end_offsets.max() <= capacity
    assert packed.sequence_id.unique().tolist() == list(
        range(packed.sequence_id.nunique())
    )
    return packed.sequence_id.nunique()


@pytest.fixture(scope="module")
def pieces_of():
    reference_tokenizer = Tokenizer.from_str(read_tokenizer("word_bpe_49k.json"))

    def encode_pieces(text):
        token_ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        return [
            token_ids[start : start + 2048].tobytes()
            for start in range(0, len(token_ids), 2048)
        ]

    return encode_pieces


def test_packing_efficiency_is_close_to_best_fit_decreasing(
    spark, larger_dir, pieces_of
):
    packed = jobs.packed_documents(spark, larger_dir).toPandas()
    expected = [
        (
            row["doc_id"],
            piece_index,
            2048 * piece_index,
            len(token_bytes) // 4,
            zlib.crc32(token_bytes),
        )
        for row in read_rows(larger_dir, "documents")
        for piece_index, token_bytes in enumerate(pieces_of(row["text"]))
    ]
    assert sorted(packed.iloc[:, :5].itertuples(index=False)) == sorted(expected)
    assert validate_and_count_sequences(packed, 2048) <= 1.01 * best_fit_decreasing(
        packed.length, 2048
    )


def test_edge_case_documents_round_trip_through_packing(spark, odd_corpus, pieces_of):
    actual = Counter(
        (doc_id, bytes(row.ids[4 * start : 4 * end]))
        for row in jobs.training_sequences(spark, odd_corpus).collect()
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], 2048]
        )
    )
    assert actual == Counter(
        (doc_id, token_bytes)
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
        for token_bytes in pieces_of(text)
    )


def test_uses_best_fit_and_prefers_longer_piece_on_conflict(spark):
    pieces_df = spark.createDataFrame(
        pa.table(
            {"length": [80, 70, 51, 19, 18], "offset": list("abcde"), "id": [1] * 5}
        )
    )
    packed = pack_sequences(pieces_df, 100).toPandas()
    assert packed.columns.tolist() == ["length", "id", "sequence_id", "offset"]
    assert sorted(packed.groupby("sequence_id").length.agg(sorted)) == [
        [18, 70],
        [19, 80],
        [51],
    ]


@pytest.mark.parametrize(
    "lengths",
    [[1] * 5000, [34] * 900 + [3] * 2000 + [100] * 50],
    ids=["tiny", "a few hot sizes"],
)
def test_skewed_lengths_across_partitions_match_best_fit_decreasing(
    as_if_large, lengths
):
    packed = pack_sequences(
        as_if_large.createDataFrame(pa.table({"length": lengths})), 100
    ).toPandas()
    assert sorted(packed.length) == sorted(lengths)
    assert validate_and_count_sequences(packed, 100) == best_fit_decreasing(
        lengths, 100
    )


@pytest.mark.parametrize(
    ("pieces", "gaps", "needed"),
    [([6, 6, 6], [], 3), ([4] * 5, [], 3), ([4, 4], [3, 3, 3], 1), ([4, 4], [8], 0)],
)
def test_min_sequences_needed_returns_lower_bound(pieces, gaps, needed):
    assert (
        min_sequences_needed(
            *(
                np.bincount(np.array(sizes, int), minlength=11)
                for sizes in (pieces, gaps)
            )
        )
        == needed
    )


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_sequences(
            spark.createDataFrame(pa.table({"length": [0, None, 11, 10]})), 10
        )


def test_empty_corpus_returns_no_pieces(spark, empty_corpus):
    assert jobs.packed_documents(spark, empty_corpus).collect() == []
