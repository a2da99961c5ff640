"""Build a training sequence packing plan from raw documents: ``python corpus_pipeline.py DATA_DIR OUT_DIR``.

Each stage takes a Spark session, the previous stage's output, and the data directory used to train the two
classifiers. Every stage except the last returns rows from its input with all columns preserved, and returns an
empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from coachline.execution import new_scratch_dir, ensure_parallelism
from coachline.llm.jobs import SOURCE_WEIGHTS, build_packing_plan, read
from coachline.llm.language import fit_language_model, filter_by_language
from coachline.llm.mixing import DatasetMixture, cyclic_weights
from coachline.llm.near_duplicates import NearDuplicates
from coachline.llm.toxicity import drop_toxic, fit_toxicity_model
from coachline.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep texts that are at least half in one known language. Null texts and texts without letters are dropped."""
    return filter_by_language(
        ensure_parallelism(docs), fit_language_model(read(spark, sf_dir, "documents"))
    )


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts classified as toxic at a probability threshold of 0.5. Null and empty texts are kept."""
    return drop_toxic(
        docs,
        fit_toxicity_model(
            read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 five-word shingle similarity, keeping each cluster's lowest ID and all rows without words."""
    return NearDuplicates(docs, words=5, threshold=0.8).documents()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times so word counts follow the source weights. Rows without words are dropped."""
    return DatasetMixture(docs, cyclic_weights(SOURCE_WEIGHTS)).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 2,048-token sequences. Null text yields only an end-of-text token."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic_documents),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to Parquet for the next stage to read.

    Output goes to ``out_dir`` or, by default, a new directory under ``spark.checkpoint.dir``. Nothing is overwritten.
    """
    folder = out_dir or new_scratch_dir(spark)
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}.parquet")
        docs = read(spark, folder, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("out_dir", help="new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.out_dir).show()
