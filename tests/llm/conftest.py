from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from pointrail.llm.corpus import read_documents
from pointrail.llm.queries import TOKENIZER_FILE
from pointrail.llm.tokenizing import LibraryEncoder, vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    load_document_column,
    create_edge_case_documents_df,
)
from tests.support import settings


@pytest.fixture(params=["given", "odd", "empty"])
def corpus(request, spark, data_dir):
    """Return a documents DataFrame and the expected text for each document id."""
    if request.param == "given":
        return read_documents(spark, data_dir), load_document_column(data_dir)
    if request.param == "odd":
        return create_edge_case_documents_df(spark), EDGE_CASE_TEXTS
    return create_documents_df(spark, {}), {}


@pytest.fixture
def tiny_batches(spark):
    """Force groups to span Arrow batches and joins to shuffle, as they do on large tables."""
    overrides = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def encoder():
    return LibraryEncoder(vocabulary_path(TOKENIZER_FILE))


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes a whole text to token ids with the tokenizers library."""
    tokenizer = Tokenizer.from_file(vocabulary_path(TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
