"""Corpus fixtures for the LLM pipeline tests."""

import pytest

from tests.llm.support import EDGE_CASE_DOCUMENTS, write_corpus
from tests.support import NO_BROADCAST_CONF


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    labels = [
        (9, 1),
        (9, 0),
        (10, None),
        (None, 1),
        (7, 0),
        (1, 1),
        (8, 0),
        (999, 1),
        (2**63 - 1, 0),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=EDGE_CASE_DOCUMENTS,
        labels=labels,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session")
def as_if_large(spark):
    """Return a session without broadcast joins or partition coalescing, so small tables use large-table plans."""
    session = spark.newSession()
    for key, value in (
        NO_BROADCAST_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ).items():
        session.conf.set(key, value)
    return session
