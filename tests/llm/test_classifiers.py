"""Test the language, quality and toxicity classifiers for held-out accuracy and edge case handling."""

import zlib

import numpy as np
import pandas as pd
import pytest

from coachline.llm import jobs, language, quality, string_kernel, toxicity
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    to_arrow_strings,
    make_dataframe,
    generate_text,
    write_corpus,
)

# Two synthetic languages with disjoint alphabets.
ALPHABETS = {"front": "abcdefghi", "back": "rstuvwxyzé"}
# These insults and their obfuscated variants below are synthetic test data.
INSULTS = ["numbskull", "blockhead", "nitwit", "dunce"]


def assign_folds(doc_ids, num_folds):
    return np.array(
        [zlib.crc32(str(doc_id).encode()) % num_folds for doc_id in doc_ids]
    )


class TestLanguage:
    ROWS = [
        (n, generate_text(n, 30, alphabet), lang)
        for n, (lang, alphabet) in enumerate(list(ALPHABETS.items()) * 40)
    ]

    @pytest.fixture(scope="class")
    @classmethod
    def model(cls, spark):
        return language.fit_language_model(
            make_dataframe(spark, "documents", cls.ROWS, clashing=True),
            sample_size=50,
            steps=100,
        )

    def test_held_out_accuracy(self, spark, larger_dir):
        result = jobs.document_languages(spark, larger_dir).toPandas()
        result = result.merge(pd.read_parquet(f"{larger_dir}/documents.parquet"))
        assert (
            result.held_out == (assign_folds(result.doc_id, 4) == 2)
        ).all() and result.score.between(0, 1).all()
        assert (result.lang == result.lang_pred)[result.held_out].mean() >= 0.98

    def test_held_out_labels_are_excluded_from_training(self, spark, tmp_path):
        rows = [
            (n, "kkk ooo", "secret") if assign_folds([n], 4) == 2 else (n, *row)
            for n, *row in self.ROWS
        ]
        result = jobs.document_languages(
            spark, write_corpus(tmp_path, documents=rows)
        ).toPandas()
        assert set(result.lang_pred) == set(ALPHABETS)

    def test_windows_cover_text_without_crossing_document_boundaries(self):
        texts = ["Ab", "", generate_text(1, 50), "é" * 30]
        windows, counts = language.extract_windows(to_arrow_strings(texts))
        reconstructed = [
            doc_windows[:, 1:61].tobytes().decode().rstrip()
            for doc_windows in np.split(windows, np.cumsum(counts)[:-1])
        ]
        assert reconstructed == [text.lower() for text in texts]

    def test_mixed_text_score_matches_dominant_language_fraction(self, model):
        text = f"{generate_text(1, 2000, ALPHABETS['front'])} {generate_text(2, 6000, ALPHABETS['back'])}"
        (prediction,) = model.predict(to_arrow_strings([text])).to_pylist()
        assert prediction == {
            "lang_pred": "back",
            "score": pytest.approx(0.76, abs=0.04),
        }

    def test_batch_predictions_match_individual_predictions(self, model):
        texts = [generate_text(n, 1 + n) for n in range(100)]
        assert model.predict(to_arrow_strings(texts)).to_pylist() == [
            model.predict(to_arrow_strings([text]))[0].as_py() for text in texts
        ]

    def test_only_texts_without_letters_are_undetermined(self, spark, model):
        result = language.identify_languages(
            make_dataframe(spark, "documents", EDGE_CASE_DOCUMENTS, clashing=True),
            model,
        ).collect()
        assert [
            (row.doc_id, row.score) for row in result if row.lang_pred == "und"
        ] == [(1, 0), (2, 0), (3, 0), (4, 0)]
        assert len(result) == len(EDGE_CASE_DOCUMENTS) and all(
            0.5 <= row.score <= 1 for row in result[4:]
        )

    def test_filter_keeps_requested_languages(self, spark, model):
        filtered_df = language.filter_by_language(
            make_dataframe(spark, "documents", self.ROWS), model, ["back"]
        )
        assert [row.lang for row in filtered_df.collect()] == ["back"] * 40


class TestQuality:
    def test_predictions_match_unseen_labels(self, spark, larger_dir):
        result = jobs.document_quality(spark, larger_dir).toPandas()
        result = result.merge(pd.read_parquet(f"{larger_dir}/labels.parquet"))
        assert (
            result.keep[result.quality == 1].mean() >= 0.99
            and result.keep[result.quality == 0].mean() <= 0.05
        )

    def test_recovers_simulated_labelling_function_accuracies(self):
        rng = np.random.default_rng(0)
        accuracy_on_good = np.array([0.95, 0.9, 0.8, 0.99, 0.6])
        accuracy_on_bad = np.array([0.9, 0.6, 0.8, 0.3, 0.95])
        is_good = rng.random((100_000, 1)) < 0.7
        is_correct = rng.random((100_000, 5)) < np.where(
            is_good, accuracy_on_good, accuracy_on_bad
        )
        votes = np.where(is_correct == is_good, quality.GOOD, quality.BAD) * (
            rng.random((100_000, 5)) < 0.8
        )
        model = quality.fit_label_model(*np.unique(votes, axis=0, return_counts=True))
        np.testing.assert_allclose(
            [model.prior, *model.accuracy_on_good, *model.accuracy_on_bad],
            [0.7, *accuracy_on_good, *accuracy_on_bad],
            atol=0.02,
        )

    def test_keeps_all_documents_in_clean_corpus(self, spark, tmp_path):
        data_dir = write_corpus(
            tmp_path, documents=[(n, generate_text(n, 1 + n)) for n in range(200)]
        )
        assert jobs.document_quality(spark, data_dir).where("keep").count() == 200

    def test_texts_without_words_score_zero(self, spark, odd_corpus):
        result = jobs.document_quality(spark, odd_corpus).collect()
        assert len(result) == len(EDGE_CASE_DOCUMENTS) and all(
            0 <= row.score <= 1 for row in result
        )
        assert sorted(row.doc_id for row in result if row.score == 0) == [1, 2, 3]


class TestToxicity:
    @pytest.fixture(scope="class")
    @classmethod
    def model(cls):
        sentences = [
            f"{generate_text(n, 4)} {INSULTS[n % 4] if n < 80 else 'friend'} {generate_text(-n - 1000, 4)}."
            for n in range(400)
        ]
        return toxicity.train(
            to_arrow_strings(sentences), np.arange(400) < 80, odds=0.25, landmarks=100
        )

    def test_held_out_accuracy(self, spark, larger_dir):
        result = jobs.document_toxicity(spark, larger_dir).toPandas()
        result = result.merge(pd.read_parquet(f"{larger_dir}/labels.parquet"))
        assert (result.held_out == (assign_folds(result.doc_id, 5) == 0)).all()
        assert (result.predicted == (result.score >= 0.5)).all()
        positive_rates = result[result.held_out].groupby("toxic").predicted.mean()
        assert positive_rates[0] <= 0.03 and positive_rates[1] >= 0.8

    def test_kernel_matches_weighted_count_of_shared_subsequences(self):
        def compute_subsequence_features(word):
            padded, weights = f" {word} ", {}
            for first, second, third in zip(*np.nonzero(np.ones([len(padded)] * 3))):
                if first < second < third <= first + 2 + string_kernel.MAX_GAPS:
                    key = padded[first] + padded[second] + padded[third]
                    weights[key] = weights.get(key, 0) + string_kernel.DECAY ** (
                        third - first - 2
                    )
            return pd.Series(weights) / np.linalg.norm(list(weights.values()))

        words = ["a", "cat", "cart", "banana", "bandana", "été", "中文字"]
        features = (
            pd.DataFrame(map(compute_subsequence_features, words)).fillna(0).to_numpy()
        )
        np.testing.assert_allclose(
            string_kernel.compute_kernel_matrix(words, words[1:5]),
            features @ features[1:5].T,
            atol=1e-6,
        )
        classifier = string_kernel.KernelMachine(
            words[1:5], np.array([1.0, -2.0, 0.5, 3.0]), -1.0
        )
        np.testing.assert_allclose(
            classifier.margins(words),
            features @ features[1:5].T @ classifier.coefficients - 1,
            atol=1e-5,
        )

    @pytest.mark.parametrize(
        "insult",
        [
            "NITWIT!",
            "n.i.t.w.i.t",
            "n i t w i t",
            "numbskuull",
            "blockxhead",
            "blo*ck-he4ad",
        ],
    )
    def test_detects_obfuscated_insults(self, model, insult):
        toxic_score, clean_score = model.scores(
            to_arrow_strings(
                [f"what an utter {insult} you are", "what an utter delight you are"]
            )
        )
        assert clean_score < 0.5 < toxic_score

    def test_detects_insults_at_end_of_long_text_regardless_of_chunk_position(
        self, model
    ):
        clean_text = f"{generate_text(399, 4)} friend. " * 5000
        texts = [clean_text, f"{clean_text} You nitwit, you blockhead, you dunce."]
        scores = model.scores(to_arrow_strings(texts))
        assert (
            scores[0] < 0.5 < scores[1]
            and model.scores(to_arrow_strings(texts[::-1])).tolist()
            == scores[::-1].tolist()
        )

    def test_texts_without_letters_score_zero(self, spark, odd_corpus):
        result = jobs.document_toxicity(spark, odd_corpus).collect()
        assert len(result) == len(EDGE_CASE_DOCUMENTS) and all(
            0 <= row.score <= 1 for row in result
        )
        assert sorted(row.doc_id for row in result if row.score == 0) == [1, 2, 3, 4]

    def test_held_out_labels_are_excluded_from_training(self, spark, tmp_path):
        held_out = assign_folds(range(100), 5) == 0
        documents = [
            (n, generate_text(n, 5) + " nitwit" * int(held_out[n])) for n in range(100)
        ]
        data_dir = write_corpus(
            tmp_path, documents=documents, labels=list(enumerate(held_out.astype(int)))
        )
        assert (
            jobs.document_toxicity(spark, data_dir).where("predicted = 0").count()
            == 100
        )


@pytest.mark.parametrize(
    "job", [jobs.document_languages, jobs.document_quality, jobs.document_toxicity]
)
def test_empty_corpus_returns_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []
