"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from coachline.llm import jobs, near_duplicates
from coachline.llm.arrays import mix64
from coachline.llm.components import connected_components
from coachline.llm.minhash import MinHasher
from coachline.llm.near_duplicates import NearDuplicates
from coachline.llm.near_duplicates_sql import NEAR_DUPLICATE_GROUPS
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_dataframe,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, run_sql


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def cluster_by_brute_force(texts, shingle_size):
    """Return (index, shingle count, component ID, kept) per text, keeping the lowest index in each component."""
    tokenized = [split_words(text.encode().lower().decode()) for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, left), (j, right) in pairs
        if left and 5 * len(left & right) >= 4 * len(left | right)
    ]
    return [
        (i, len(shingle_sets[i]), component_id, i == component_id)
        for i, component_id in sorted(
            find_connected_components(range(len(shingle_sets)), edges).items()
        )
    ]


def mutate_text(text, seed, num_edits):
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_edge_case_texts():
    chain_words = generate_text("chain", 400).split()
    base = generate_text("base", 200)
    passage = generate_text("passage", 60)
    chain_texts = [
        " ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)
    ]
    base_variants = [
        base,
        *(mutate_text(base, seed, 3 + seed % 5) for seed in range(120)),
    ]
    shared_prefix_texts = [
        f"{passage} {generate_text(seed, 3 + seed % 30)}" for seed in range(150)
    ]
    borderline_texts = [
        generate_text(f"pair {seed}", num_words)
        for seed in range(20)
        for num_words in (103, 83 - seed % 2)
    ]
    texts = [
        *chain_texts,
        *base_variants,
        *shared_prefix_texts,
        *borderline_texts,
        *["a b", "A\tB", "a b c", "É", "é", ""] * 9,
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("folder", ["larger_dir", "empty_corpus"])
def test_job_matches_reference_sql(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        jobs.near_duplicate_groups(spark, data_dir),
        run_sql(NEAR_DUPLICATE_GROUPS, data_dir),
    )


def test_matches_brute_force_on_chains_skewed_buckets_and_borderline_pairs(
    as_if_large, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_FIRST_HUBS", 8)
    texts = make_edge_case_texts()
    groups_df = NearDuplicates(
        make_dataframe(as_if_large, "documents", enumerate(texts)), words=4
    ).groups()
    assert sorted(groups_df.collect()) == cluster_by_brute_force(texts, 4)


def test_comparison_count_is_linear_in_document_count(spark, monkeypatch):
    base = generate_text("base", 300)
    passage = generate_text("passage", 60)
    comparison_counts = []
    original_confirmed = NearDuplicates._confirmed
    texts = [
        text
        for seed in range(1000)
        for text in (
            base,
            mutate_text(base, seed, 1),
            f"{passage} {generate_text(seed, 20)}",
        )
    ]
    monkeypatch.setattr(
        NearDuplicates,
        "_confirmed",
        lambda self, edges, shingle_sets: comparison_counts.append(edges.count())
        or original_confirmed(self, edges, shingle_sets),
    )
    assert (
        NearDuplicates(make_dataframe(spark, "documents", enumerate(texts)))
        .groups()
        .filter("kept")
        .count()
        == 1001
    )
    assert sum(comparison_counts) < len(texts)


def test_groups_all_edge_case_rows_and_keeps_one_per_group(spark):
    documents_df = make_dataframe(
        spark, "documents", EDGE_CASE_DOCUMENTS, clashing=True
    )
    deduplicator = NearDuplicates(documents_df)
    group_rows = deduplicator.groups().collect()
    deduplicated_df = deduplicator.documents()
    assert len(group_rows) == len(EDGE_CASE_DOCUMENTS)
    assert {(row.doc_id, row.component_id) for row in group_rows if not row.kept} == {
        (10, 9),
        (None, 9),
    }
    assert sorted(row.doc_id for row in group_rows if not row.n_shingles) == [1, 2, 3]
    assert deduplicated_df.columns == documents_df.columns
    expected = set(EDGE_CASE_DOCUMENTS) - {
        EDGE_CASE_DOCUMENTS[11],
        EDGE_CASE_DOCUMENTS[13],
    }
    assert sorted(
        (tuple(row)[:4] for row in deduplicated_df.collect()), key=repr
    ) == sorted(expected, key=repr)


@pytest.mark.parametrize(
    "size", [2, 20, 2000], ids=["mostly densified", "partly densified", "full"]
)
def test_minhash_signatures_estimate_jaccard_similarity(size):
    hashes = mix64(np.arange(200 * 3 * size)).reshape(200, -1)
    shingle_sets = np.sort(np.vstack([hashes[:, : 2 * size], hashes[:, size:]]))
    left, right = np.split(
        MinHasher().signatures(shingle_sets.ravel(), np.full(400, 2 * size)), 2
    )
    assert (left == right).mean() == pytest.approx(1 / 3, abs=0.02)
    assert all(
        np.isin(signature, shingles).all()
        for signature, shingles in zip(left, shingle_sets)
    )


@pytest.mark.parametrize("links_per_task", [40, 10_000])
def test_connected_components_merges_chains_and_stars_across_tasks(
    spark, links_per_task
):
    nodes = random.Random(0).sample(range(-500, 500), 200)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[70], node) for node in nodes[70:150]),
        *zip(nodes[150::2], nodes[151::2]),
    ]
    components_df = connected_components(
        spark.createDataFrame(pa.table(list(zip(*edges)), ["a", "b"])), links_per_task
    )
    assert sorted(components_df.collect()) == sorted(
        pair
        for pair in find_connected_components(nodes, edges).items()
        if pair[0] != pair[1]
    )
