"""Corpus processing jobs over a data directory with ``documents``, ``labels``, ``embeddings`` and ``pages`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachline.execution import ensure_parallelism
from coachline.llm.extraction import extract_text, fit_block_labeller
from coachline.llm.fingerprints import fingerprint
from coachline.llm.language import fit_language_model, identify_languages
from coachline.llm.mixing import DatasetMixture, cyclic_weights
from coachline.llm.near_duplicates import NearDuplicates
from coachline.llm.neighbours import MultiIndex
from coachline.llm.packing import pack_sequences
from coachline.llm.pieces import assemble_sequences, tokenize_into_pieces
from coachline.llm.quality import fit_quality_model, score_quality
from coachline.llm.token_counts import count_tokens
from coachline.llm.toxicity import fit_toxicity_model, score_toxicity

SOURCE_WEIGHTS = (5, 2, 1)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the named Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a row is in ``fold``, by the CRC-32 of ``doc_id`` as a string. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def document_languages(
    spark: SparkSession, data_dir: str, sample_size: int = 12_000
) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training for evaluation."""
    documents_df = read(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", in_fold(2, 4).alias("held_out")
    )
    model = fit_language_model(documents_df.filter("NOT held_out"), sample_size)
    return identify_languages(ensure_parallelism(documents_df), model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_quality(
    spark: SparkSession, data_dir: str, sample_size: int = 4000
) -> DataFrame:
    """Score document quality from 0 to 1 with a model trained only on heuristics, and flag the documents to keep."""
    documents_df = _read_texts(spark, data_dir)
    return score_quality(
        documents_df, fit_quality_model(documents_df, sample_size)
    ).select("doc_id", "score", "keep")


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, words: int = 4, threshold: float = 0.8
) -> DataFrame:
    """Group near-duplicate documents by word shingle similarity, and flag the first of each group to keep."""
    return NearDuplicates(_read_texts(spark, data_dir), words, threshold).groups()


def nearest_neighbours(
    spark: SparkSession, data_dir: str, neighbours: int = 5, query_step: int = 50
) -> DataFrame:
    """Search all embeddings for the cosine nearest neighbours of those whose id is a multiple of ``query_step``."""
    embeddings_df = read(spark, data_dir, "embeddings")
    neighbours_df = MultiIndex(embeddings_df, neighbours).search(
        embeddings_df.filter(F.col("vec_id") % query_step == 0)
    )
    return neighbours_df.sortWithinPartitions("query_id", "rank")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a locality-sensitive digest for each document."""
    return _read_texts(spark, data_dir).select(
        "doc_id", fingerprint("text").alias("fingerprint")
    )


def packed_documents(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "word_bpe_49k.json",
    capacity: int = 2048,
) -> DataFrame:
    """Bin-pack all documents into sequences, and return the position of each piece."""
    return build_packing_plan(_read_texts(spark, data_dir), tokenizer, capacity)


def build_packing_plan(
    documents_df: DataFrame, tokenizer: str = "word_bpe_49k.json", capacity: int = 2048
) -> DataFrame:
    """Pack the output of `tokenize_into_pieces`, shuffling each piece's CRC-32 instead of its token ids."""
    pieces_df = tokenize_into_pieces(documents_df, tokenizer, capacity)
    return pack_sequences(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def training_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "word_bpe_49k.json",
    capacity: int = 2048,
) -> DataFrame:
    """Bin-pack all documents into sequences, and return each sequence's token ids."""
    documents_df = _read_texts(spark, data_dir)
    return assemble_sequences(
        pack_sequences(
            tokenize_into_pieces(documents_df, tokenizer, capacity), capacity
        )
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "byte_bpe_50k.json",
    limit: int = 512,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more tokens than the limit."""
    counts_df = count_tokens(_read_texts(spark, data_dir), tokenizer)
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def source_mix(
    spark: SparkSession, data_dir: str, budget_share: float = 1.0, epochs: int = 3
) -> DataFrame:
    """Compute how many times each document is sampled, cycling `SOURCE_WEIGHTS` over the sources in name order."""
    return DatasetMixture(
        read(spark, data_dir, "documents"),
        cyclic_weights(SOURCE_WEIGHTS),
        budget_share,
        epochs,
    ).summary()


def document_toxicity(
    spark: SparkSession, data_dir: str, sample_size: int = 4000
) -> DataFrame:
    """Score each document's toxicity, holding out the labels of 20% of the documents for evaluation."""
    documents_df = read(spark, data_dir, "documents").select(
        "doc_id", "text", in_fold(0, 5).alias("held_out")
    )
    model = fit_toxicity_model(
        documents_df,
        read(spark, data_dir, "labels").filter(~in_fold(0, 5)),
        sample_size,
    )
    return score_toxicity(ensure_parallelism(documents_df), model).select(
        "doc_id", "held_out", "score", "predicted"
    )


def page_texts(spark: SparkSession, data_dir: str, sample_size: int = 200) -> DataFrame:
    """Extract each web page's main content, removing menus, adverts, comments and markup."""
    pages_df = read(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_text(
        ensure_parallelism(pages_df), fit_block_labeller(pages_df, sample_size)
    ).drop("html")


JOBS = (
    page_texts,
    document_languages,
    document_quality,
    document_toxicity,
    near_duplicate_groups,
    document_fingerprints,
    nearest_neighbours,
    token_counts,
    source_mix,
    packed_documents,
    training_sequences,
)
