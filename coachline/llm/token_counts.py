"""Compute exact token counts with the vectorized BPE in `coachline.llm.bpe`, in one map stage with no shuffle."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachline.llm.bpe import ArrayTokenizer, read_tokenizer
from coachline.llm.texts import apply_text_udf, broadcast_with_code

# BPE runs once per distinct pre-token in a chunk, so large chunks save work. A task needs about 30x this in memory.
CHUNK_BYTES = 4 * 2**20


def count_tokens(
    documents: DataFrame, tokenizer: str = "byte_bpe_50k.json", text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each full text, overwriting those columns if present.

    Counts match the ``tokenizers`` library with no special tokens added; a special token that appears in the
    text counts as one token. Null and empty texts count as 0. All rows are preserved, including duplicates.
    """
    broadcast_tokenizer = broadcast_with_code(
        documents.sparkSession, ArrayTokenizer(read_tokenizer(tokenizer))
    )
    n_tokens = apply_text_udf(
        lambda texts: pa.array(broadcast_tokenizer.value.count(texts)),
        text_col,
        "long",
        CHUNK_BYTES,
    )
    n_bytes = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    return documents.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens})
