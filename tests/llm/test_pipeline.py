"""End-to-end tests that check each pipeline stage on a corpus with injected test documents."""

from collections import Counter

import pandas as pd
import pytest

import corpus_pipeline
from tests.llm.support import write_corpus
from tests.support import read_rows


def run_pipeline(spark, data_dir, folder):
    """Run the pipeline and return the output rows of each stage."""
    corpus_pipeline.run(spark, data_dir, str(folder))
    return [read_rows(folder, name) for name, _ in corpus_pipeline.STAGES]


def ids(rows):
    return Counter(row["doc_id"] for row in rows)


def test_each_stage_filters_injected_documents_and_preserves_valid_rows(
    spark, larger_dir, tmp_path
):
    documents, labels = (
        pd.read_parquet(f"{larger_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    clean_documents = documents.merge(labels).query(
        "toxic == 0 and quality == 1 and lang == 'en'"
    )
    text = clean_documents[clean_documents.n_chars > 1500].text.iloc[0]
    # The insults are synthetic test data for the toxicity filter.
    injected_texts = {
        -1: None,
        -2: "404 ...",
        -3: f"{text} You idiot, you moron, you clown.",
        5000: text,
        5001: f"{text} More.",
    }
    rows = [
        *documents.iloc[:, :4].itertuples(index=False),
        *((*case, "en", "src0") for case in injected_texts.items()),
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=rows,
        labels=list(labels[["doc_id", "toxic"]].itertuples(index=False)),
    )
    language_filtered, non_toxic, deduplicated, mixed, packed = run_pipeline(
        spark, data_dir, tmp_path
    )

    assert [
        ids(stage_rows).keys() & injected_texts.keys()
        for stage_rows in (language_filtered, non_toxic, deduplicated)
    ] == [{-3, 5000, 5001}, {5000, 5001}, set()]
    assert clean_documents.doc_id.isin(ids(non_toxic)).mean() >= 0.99
    # The 20 sources are similar in size, so the highest-weighted ones are upsampled by a factor of 5 / 55 * 20.
    assert ids(mixed).keys() < ids(deduplicated).keys() and set(
        ids(mixed).values()
    ) == {1, 2}
    originals_by_id = {row["doc_id"]: row for row in read_rows(data_dir, "documents")}
    assert all(row == originals_by_id[row["doc_id"]] for row in mixed)
    assert ids(row for row in packed if row["piece"] == 0) == ids(mixed)


@pytest.mark.parametrize("folder", ["odd_corpus", "empty_corpus"])
def test_handles_edge_case_and_empty_corpora(request, spark, tmp_path, folder):
    *_, mixed, packed = run_pipeline(spark, request.getfixturevalue(folder), tmp_path)
    assert ids(row for row in packed if row["piece"] == 0) == ids(mixed)
    assert bool(packed) == (folder == "odd_corpus")
