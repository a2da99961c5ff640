"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    },
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}
# Output and intermediate column names that could collide with input columns.
COLLIDING_COLUMNS = (
    "score predicted keep lang_pred held_out n_tokens n_bytes key row rows copies size label draw node bucket cell "
    "vector shard piece ids offset sequence_id weight queue pattern"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words=100, alphabet="abcdefghijklmnopqrstuvwxyz"):
    """Generate sentences of random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) + "." * (n % 9 == 8)
        for n in range(num_words)
    )


def make_arrow_table(name, rows, clashing=False):
    """Build an Arrow table from tuples, filling omitted trailing fields with nulls."""
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name], row)) for row in rows], pa.schema(SCHEMAS[name])
    )
    for column in COLLIDING_COLUMNS if clashing else []:
        table = table.append_column(
            column, pa.array(["extra"] * len(table), pa.string())
        )
    return table


def make_dataframe(spark, name, rows, clashing=False):
    return spark.createDataFrame(make_arrow_table(name, list(rows), clashing))


def write_corpus(folder, **rows_by_table):
    """Write every table to ``folder`` with `COLLIDING_COLUMNS` added and return the path. Tables default to empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, []), clashing=True),
            folder / f"{name}.parquet",
        )
    return str(folder)


def to_arrow_strings(texts):
    return pa.array(texts, pa.large_string())


EDGE_CASE_DOCUMENTS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\r\n", "en", ""),
    (4, "123 !!! 4.5", "de", "b"),
    (5, "x", None, "b"),
    (6, "İstanbul ẞ 中文 😀 é \x00 <|endoftext|>", "fr", "é"),
    (7, generate_text("long", 60_000), "en", "a"),
    (8, "z" * 50_000, "en", None),
    (9, generate_text("repeated"), "en", "a"),
    (9, generate_text("repeated"), "en", "a"),
    (9, generate_text("same id"), "de", "a"),
    (10, generate_text("repeated").upper(), "en", "b"),
    (None, generate_text("no id"), "en", "b"),
    (None, generate_text("repeated"), None, None),
    (-(2**63), generate_text("lowest"), "en", "c"),
    (2**63 - 1, generate_text("highest"), "en", "c"),
]
