"""Tests for word splitting, tokenization and chunking against regular expressions and the ``tokenizers`` library."""

import json

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coachline.llm import jobs
from coachline.llm.bpe import ArrayTokenizer, UnsupportedTokenizerError, read_tokenizer
from coachline.llm.pieces import tokenize_into_pieces
from coachline.llm.texts import WordCache, Words, chunks
from tests.llm.support import to_arrow_strings, make_dataframe, split_words
from tests.support import read_rows

FRAGMENTS = [
    *"'  \n\t\r 　\x1c\x00aerlsSİéΣẞ1²٣!中😀՘",
    "'s",
    "'ll",
    "'re",
    "aaa",
    "the",
    "é",
]
FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
    min_size=1,
    max_size=20,
)
FUZZ_SETTINGS = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both(request):
    tokenizer_json = read_tokenizer(request.param)
    return ArrayTokenizer(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_same_ids(tokenizer_pair, texts):
    array_tokenizer, reference_tokenizer = tokenizer_pair
    token_ids, counts = array_tokenizer.encode(to_arrow_strings(texts))
    expected = [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert [
        part.tolist() for part in np.split(token_ids, np.cumsum(counts)[:-1])
    ] == expected
    assert array_tokenizer.count(to_arrow_strings(texts)).tolist() == list(
        map(len, expected)
    )


@FUZZ_SETTINGS
@given(TEXTS)
def test_token_ids_match_reference_tokenizer(both, texts):
    assert_same_ids(both, texts)


def test_basic_multilingual_plane_characters_match_reference_tokenizer(both):
    assert_same_ids(
        both, [f"a{chr(code_point)}{chr(code_point)}1" for code_point in range(0xD800)]
    )


@FUZZ_SETTINGS
@given(TEXTS)
def test_words_are_split_and_hashed_by_value(texts):
    words = Words(to_arrow_strings(texts))
    expected = [word for text in texts for word in split_words(text)]
    vocabulary, indices = words.distinct()
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert vocabulary.take(indices).to_pylist() == expected
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(words.hashes()))
        == len(set(expected))
    )


def test_chunks_preserve_text_boundaries_and_order():
    actual = [
        chunk.to_pylist()
        for chunk in chunks(to_arrow_strings(["a", None, "b" * 5000, "c"]), 1000)
    ]
    assert actual == [["a", ""], ["b" * 5000], ["c"]]


def test_word_cache_returns_all_values_when_over_capacity():
    cache = WordCache(lambda words: list(map(len, words)), capacity=1)
    assert cache(["a", "bb"]) + cache(["ccc", "a", "bb"]) == [1, 2, 3, 1, 2]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus", "empty_corpus"])
def test_token_counts_match_reference_for_every_row(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    reference_tokenizer = Tokenizer.from_str(read_tokenizer("byte_bpe_50k.json"))
    documents = [
        (row["doc_id"], row["text"] or "") for row in read_rows(data_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            len(text.encode()),
            count := len(reference_tokenizer.encode(text)),
            count > 512,
        )
        for doc_id, text in documents
    ]
    assert sorted(
        map(tuple, jobs.token_counts(spark, data_dir).collect()), key=repr
    ) == sorted(expected, key=repr)


def test_splits_only_documents_exceeding_capacity(spark):
    pieces_df = tokenize_into_pieces(
        make_dataframe(
            spark, "documents", [(0, None), (3, "a " * 3), (4, "a " * 4), (7, "a " * 7)]
        ),
        capacity=4,
    )
    expected = [
        (0, 0, 0, 1),
        (3, 0, 0, 4),
        (4, 0, 0, 4),
        (4, 1, 4, 1),
        (7, 0, 0, 4),
        (7, 1, 4, 4),
    ]
    assert sorted(pieces_df.drop("ids").collect()) == expected


def test_unsupported_tokenizer_falls_back_to_tokenizers_library(spark, tmp_path):
    tokenizer_json = json.dumps(
        json.loads(read_tokenizer("byte_bpe_50k.json"))
        | {"normalizer": {"type": "Lowercase"}}
    )
    with pytest.raises(UnsupportedTokenizerError):
        ArrayTokenizer(tokenizer_json)
    (tmp_path / "other.json").write_text(tokenizer_json)
    piece = tokenize_into_pieces(
        make_dataframe(spark, "documents", [(1, "Hello World")]),
        str(tmp_path / "other.json"),
        end_id=9,
    ).first()
    assert np.frombuffer(piece.ids, "<u4").tolist() == [
        *Tokenizer.from_str(tokenizer_json).encode("Hello World").ids,
        9,
    ]
