import pytest

from tests.llm.corpora import DOCUMENT_SCHEMA, with_clashing_columns


@pytest.fixture(scope="session")
def corpus(frame):
    """Return a factory for multi-partition DataFrames with extra columns to test name collisions."""

    def build_corpus(rows, columns=DOCUMENT_SCHEMA):
        return with_clashing_columns(frame(columns, *rows).repartition(3))

    return build_corpus
