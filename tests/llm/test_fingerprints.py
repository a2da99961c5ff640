"""Test quartile bucket digests against a brute-force count of byte triplets."""

from itertools import combinations

import numpy as np
import pytest

from coachline.llm import fingerprints, jobs
from coachline.llm.fingerprints import (
    bucket_counts,
    digests,
    fingerprint,
    digest_similarity,
)
from coachline.llm.texts import get_bytes_and_offsets
from tests.llm.support import EDGE_CASE_DOCUMENTS, to_arrow_strings, generate_text


def counted_one_by_one(text):
    data = text.encode() + b"\xff" * 4
    weights = fingerprints._WEIGHTS.tolist()
    counts = [0] * 128
    for start in range(len(data) - 4):
        for pair in combinations(range(1, 5), 2):
            hash_value = (
                sum(
                    (data[start + offset] + 1) * weights[offset]
                    for offset in (0, *pair)
                )
                % 2**32
            )
            counts[(hash_value ^ hash_value >> 15) * weights[-1] % 2**32 >> 25] += 1
    return counts


@pytest.mark.parametrize("stride", [1, 7, 2**15])
def test_bucket_counts_match_reference_for_each_text(monkeypatch, stride):
    monkeypatch.setattr(fingerprints, "_STRIDE", stride)
    texts = ["", "a", "é😀", generate_text(1, 30), "", generate_text(2, 5), ""]
    assert bucket_counts(
        *get_bytes_and_offsets(to_arrow_strings(texts))
    ).tolist() == list(map(counted_one_by_one, texts))


def test_digest_body_encodes_bucket_quartiles():
    text = generate_text(1, 2000)
    counts = np.array(counted_one_by_one(text))
    body = bytes.fromhex(digests(to_arrow_strings([text]))[0].as_py())[4:]
    expected = np.searchsorted(np.sort(counts)[[31, 63, 95]], counts)
    assert [
        byte >> shift & 3 for byte in body for shift in (6, 4, 2, 0)
    ] == expected.tolist()


def test_similarity_decreases_as_more_text_is_replaced(spark):
    text = generate_text(1, 1000)
    replacement = generate_text(2, 1000)
    prefix_lengths = [len(text), len(text) - 100, 2 * len(text) // 3, 0]
    pairs = spark.createDataFrame(
        [
            (text, text[:length] + replacement[length : len(text)])
            for length in prefix_lengths
        ]
        + [(text, None)],
        "a string, b string",
    )
    scores = [
        score
        for (score,) in pairs.select(
            digest_similarity(fingerprint("a"), fingerprint("b"))
        ).collect()
    ]
    assert 1 == scores[0] > scores[1] > 0.9 > scores[2] > scores[3] > scores[4] == 0
    assert pairs.select(digest_similarity("a", "b")).distinct().collect() == [(None,)]


def test_digest_depends_only_on_text(spark, odd_corpus, empty_corpus):
    expected = [
        (doc_id, digests(to_arrow_strings([text or ""]))[0].as_py())
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert sorted(
        map(tuple, jobs.document_fingerprints(spark, odd_corpus).collect()), key=repr
    ) == sorted(expected, key=repr)
    assert jobs.document_fingerprints(spark, empty_corpus).collect() == []
