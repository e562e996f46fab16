import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from ``(doc_id, text)`` pairs, with a further column."""

    def build(rows):
        return spark.createDataFrame(
            [(i, t, "x") for i, t in rows], "doc_id bigint, text string, source string"
        )

    return build
