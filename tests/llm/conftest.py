from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame

from slopeledger.llm.queries import read_documents
from tests.llm import corpora


class Corpus(NamedTuple):
    """A stored corpus and the expected text of each document, with nulls as empty strings."""

    folder: str
    rows: DataFrame
    texts: dict[int, str]


def _load_corpus(spark, folder: str, texts: dict[int, str | None]) -> Corpus:
    expected_texts = {doc_id: texts[doc_id] or "" for doc_id in sorted(texts)}
    return Corpus(folder, read_documents(spark, folder), expected_texts)


def _write_corpus(spark, folder, texts: dict[int, str | None]) -> Corpus:
    documents = corpora.with_edge_case_rows(corpora.table(spark, texts))
    documents.repartition(3).write.parquet(f"{folder}/documents.parquet")
    return _load_corpus(spark, str(folder), texts)


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> Corpus:
    return _write_corpus(
        spark, tmp_path_factory.mktemp("odd"), corpora.generate_edge_case_texts()
    )


@pytest.fixture(scope="session")
def no_documents(spark, tmp_path_factory) -> Corpus:
    return _write_corpus(spark, tmp_path_factory.mktemp("none"), {})


@pytest.fixture(scope="session")
def realistic(spark, larger_sample) -> Corpus:
    return _load_corpus(spark, larger_sample, corpora.read_stored_texts(larger_sample))


@pytest.fixture(params=["odd", "no_documents", "realistic"])
def corpus(request) -> Corpus:
    return request.getfixturevalue(request.param)
