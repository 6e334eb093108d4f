"""Shared fixtures for the corpus operator tests. All texts are synthetic."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import DOCUMENTS_SCHEMA, frame, make_edge_case_rows


@pytest.fixture(scope="session")
def sample_documents(larger_dir):
    """Return the generated documents as a list of dictionaries."""
    return pq.read_table(f"{larger_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Return edge-case documents: nulls in every column, empty and very long texts, and duplicate rows and ids."""
    return frame(spark, make_edge_case_rows(), DOCUMENTS_SCHEMA)


@pytest.fixture(scope="session")
def odd_corpus_dir(odd_documents, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("odd_corpus")
    odd_documents.write.parquet(f"{corpus_dir}/documents.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, sample_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "pages", "embeddings", "conversations"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            f"{corpus_dir}/{name}.parquet",
        )
    return str(corpus_dir)
