"""Tests for source mixing against hand-computed targets and fair queueing guarantees."""

import re
from collections import Counter

import pytest

from coachline.llm import jobs
from coachline.llm.mixing import DatasetMixture, cyclic_weights, named_weights
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_dataframe, split_words
from tests.support import plans_run

# In code point order, sources B, a, é and null get weights 5, 2, 1 and 5. B is capped at 300 of the 3,000 words,
# so the remaining 2,700 are split 2 : 1 : 5.
SOURCE_WORD_COUNTS = {"B": 100, "a": 1000, "é": 1000, None: 900}
TARGET_WORD_COUNTS = {"B": 300, "a": 675, "é": 337.5, None: 1687.5}
TEXTS = [
    ("w " * size, None, source)
    for source, word_count in SOURCE_WORD_COUNTS.items()
    for size in (4, 16) * (word_count // 20)
]
ROWS = [(doc_id, *fields) for doc_id, fields in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def mix(spark):
    return DatasetMixture(
        make_dataframe(spark, "documents", ROWS), cyclic_weights([5, 2, 1])
    )


def test_sources_approximate_targets_and_repeat_only_after_full_epochs(mix):
    rows = mix.summary().collect()
    assert sum(row.taken for row in rows) == pytest.approx(3000, abs=8)
    for source, target in TARGET_WORD_COUNTS.items():
        source_rows = [row for row in rows if row.source == source]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (SOURCE_WORD_COUNTS[source], target)
        }
        assert sum(row.taken for row in source_rows) == pytest.approx(target, abs=24)
        assert max(row.copies for row in source_rows) <= min(
            3, 1 + min(row.copies for row in source_rows)
        )


def test_stream_prefix_follows_source_weights(mix):
    stream = mix.order().toPandas().sort_values("position").fillna("null")
    assert (
        stream.position.tolist() == (stream["size"].cumsum() - stream["size"]).tolist()
    )
    prefix_word_counts = stream[stream.position < 650].groupby("source")["size"].sum()
    assert prefix_word_counts.to_dict() == pytest.approx(
        {"B": 250, "a": 100, "é": 50, "null": 250}, abs=24
    )


def test_mixture_is_independent_of_row_order_and_partitioning(as_if_large, mix):
    repartitioned_mix = DatasetMixture(
        make_dataframe(as_if_large, "documents", ROWS[::-1]).repartition(7),
        cyclic_weights([5, 2, 1]),
    )
    assert sorted(repartitioned_mix.summary().collect()) == sorted(
        mix.summary().collect()
    )


def test_excludes_unweighted_sources_even_when_under_budget(spark):
    mix = DatasetMixture(
        make_dataframe(spark, "documents", ROWS), named_weights({"B": 1}), epochs=2
    )
    assert {
        (row.source == "B", row.target, row.copies) for row in mix.summary().collect()
    } == {(True, 200, 2), (False, 0, 0)}


def test_edge_case_copy_counts_match_summary_without_python_udfs(spark, odd_corpus):
    documents_df = jobs.read(spark, odd_corpus, "documents")
    with plans_run(spark) as plans:
        mix = DatasetMixture(documents_df, cyclic_weights([5, 2, 1]))
        summary_rows = mix.summary().collect()
        mixed_rows = mix.documents().collect()
    assert not re.search("Python|Pandas|Arrow", "".join(plans))
    assert Counter((row.doc_id, row.size) for row in summary_rows) == Counter(
        (row[0], len(split_words(row[1]))) for row in EDGE_CASE_DOCUMENTS
    )
    assert Counter(row.doc_id for row in mixed_rows) == Counter(
        row.doc_id for row in summary_rows for _ in range(row.copies)
    )
    assert mixed_rows and set(mixed_rows) <= set(documents_df.collect())


def test_empty_corpus_returns_empty_mixture(spark, empty_corpus):
    assert jobs.source_mix(spark, empty_corpus).collect() == []
