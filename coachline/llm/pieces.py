"""Tokenize documents into pieces that fit a training sequence, and assemble packed pieces into sequences."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coachline.llm.arrays import lengths_to_offsets, get_row_indices, concat_ranges
from coachline.llm.bpe import ArrayTokenizer, UnsupportedTokenizerError, read_tokenizer
from coachline.llm.texts import cut, apply_text_udf, broadcast_with_code
from coachline.llm.token_counts import CHUNK_BYTES

ID_BYTES = 4


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer: str = "word_bpe_49k.json",
    capacity: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, and split the result only if it exceeds ``capacity``.

    Each output row has ``doc_id``, the ``piece`` index, its ``start`` token offset, its ``length``, and its ``ids``
    encoded as little-endian uint32. A null or empty text produces only ``end_id``. Every input row is treated as
    a document, including duplicates and rows with a null id. Other columns are ignored.
    """
    tokenizer_json = read_tokenizer(tokenizer)
    try:
        broadcast_tokenizer = broadcast_with_code(
            documents.sparkSession, ArrayTokenizer(tokenizer_json)
        )
    except UnsupportedTokenizerError:
        broadcast_tokenizer = broadcast_with_code(
            documents.sparkSession, _HuggingFaceTokenizer(tokenizer_json)
        )

    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        ids, token_counts = broadcast_tokenizer.value.encode(texts)
        terminated_ids = np.insert(ids, np.cumsum(token_counts), end_id).astype("<u4")
        piece_counts = token_counts // capacity + 1
        piece_offsets = np.append(
            lengths_to_offsets(token_counts + 1)[get_row_indices(piece_counts)]
            + concat_ranges(0, piece_counts) * capacity,
            len(terminated_ids),
        )
        serialized_pieces = cut(
            terminated_ids.view(np.uint8), piece_offsets * ID_BYTES, pa.large_binary()
        ).cast(pa.binary())
        return pa.ListArray.from_arrays(
            lengths_to_offsets(piece_counts).astype(np.int32), serialized_pieces
        )

    exploded_pieces = F.posexplode(
        apply_text_udf(tokenize_and_split, "text", "array<binary>", CHUNK_BYTES)
    ).alias("piece", "ids")
    return documents.select("doc_id", exploded_pieces).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        F.expr(f"octet_length(ids) DIV {ID_BYTES}").alias("length"),
        "ids",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id``, with concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


class _HuggingFaceTokenizer:
    """Drop-in fallback for ``tokenizers`` files that `ArrayTokenizer` does not support. Several times slower."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(encoded), np.int32), np.fromiter(
            map(len, encoded), np.int64
        )
