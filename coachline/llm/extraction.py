"""Main content extraction from web pages with a block-level sequence labeller (Leonhardt et al., 2020).

A bidirectional LSTM reads all blocks of a page as tag-path and hashed-word vectors, so each block is classified
with the whole page as context. Inference is a single map over the pages, with no shuffle.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachline.llm.arrays import lengths_to_offsets, concat_ranges
from coachline.llm.html_blocks import NUM_FEATURES, extract_block_features, parse_blocks
from coachline.llm.html_examples import SyntheticPageGenerator, Example, label_by_markup
from coachline.llm.learning import Adam, balanced_sample, collect_texts, lottery
from coachline.llm.lstm import SequenceLabeller
from coachline.llm.texts import apply_text_udf

_PAGES_PER_BATCH = 32


def fit_block_labeller(
    pages_df: DataFrame,
    sample_size: int = 200,
    sample_bytes: int = 4 * 2**20,
    max_blocks: int = 150,
    layouts: int = 3000,
    steps: int = 600,
    seed: int = 0,
) -> SequenceLabeller:
    """Train on a sample of ``pages_df`` (``page_id``, ``html``) and ``layouts`` pages synthesized from its paragraphs.

    The sample is capped at ``sample_size`` pages and ``sample_bytes`` in total, and may be empty. Pages with more
    than ``max_blocks`` blocks would make training steps very slow, so they only supply text for synthetic pages.
    """
    keyed_df = pages_df.select(
        F.xxhash64("page_id", "html").alias("key"),
        F.col("html").cast("string").alias("text"),
    )
    sample_df, _ = balanced_sample(
        keyed_df.select("key", F.lit("page").alias("label")),
        sample_size,
        lottery("key"),
    )
    parsed = list(
        map(
            parse_blocks,
            collect_texts(sample_df, keyed_df, sample_bytes)["text"].to_pylist(),
        )
    )
    labelled = [
        (blocks, labels) for blocks in parsed if (labels := label_by_markup(blocks))
    ]
    paragraphs = [
        block.text
        for blocks in parsed
        for block in blocks
        if 2 * block.linked < len(block.text) < 4000
    ]
    generator = SyntheticPageGenerator(paragraphs, seed)
    examples = [example for example in labelled if len(example[0]) <= max_blocks]
    return train(
        [*examples, *(generator.example() for _ in range(layouts))], steps, seed
    )


def train(examples: list[Example], steps: int, seed: int) -> SequenceLabeller:
    """Fit a labeller on labelled pages, bucketed by length because a batch's sequences are processed in lockstep."""
    examples = sorted(examples, key=lambda example: len(example[0]))
    features = extract_block_features([blocks for blocks, _ in examples])
    labels = np.array([label for _, labels in examples for label in labels], np.float32)
    lengths = np.array([len(blocks) for blocks, _ in examples])
    rng = np.random.default_rng(seed)
    offsets = lengths_to_offsets(lengths)
    labeller = SequenceLabeller(NUM_FEATURES, rng)
    optimizer = Adam(labeller.parameters, rate=0.01, steps=steps)
    buckets = np.array_split(np.arange(len(examples)), min(len(examples), 5))
    for step in range(steps):
        batch = rng.choice(buckets[step % len(buckets)], _PAGES_PER_BATCH)
        rows = concat_ranges(offsets[batch], lengths[batch])
        optimizer.update(
            labeller.gradients(features[rows], lengths[batch], labels[rows])
        )
    return labeller


def extract_main_texts(labeller: SequenceLabeller, pages: list[str]) -> list[str]:
    """Return the text of the blocks classified as main content for each page, one block per line."""
    parsed = list(map(parse_blocks, pages))
    lengths = np.fromiter(map(len, parsed), np.int64)
    is_main = np.split(
        labeller.probabilities(extract_block_features(parsed), lengths) >= 0.5,
        np.cumsum(lengths)[:-1],
    )
    return [
        "\n".join(block.text for block in compress(blocks, mask))
        for blocks, mask in zip(parsed, is_main)
    ]


def extract_text(
    pages_df: DataFrame, labeller: SequenceLabeller, html_col: str = "html"
) -> DataFrame:
    """Add or replace the ``text`` (main content) and ``n_chars`` (code point count) columns for each full HTML page.

    Blocks keep their page order, with HTML entities decoded and whitespace collapsed; ``<br>`` ends a block. Pages
    that are null, empty or have no main content yield an empty string. All rows are kept, including duplicates.
    """
    text = apply_text_udf(
        lambda batch: pa.array(
            extract_main_texts(labeller, batch.to_pylist()), pa.string()
        ),
        html_col,
        "string",
    )
    return pages_df.withColumn("text", text).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )
