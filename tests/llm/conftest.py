import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents frame from (doc_id, text) rows."""

    def build(rows):
        return spark.createDataFrame(rows, "doc_id long, text string")

    return build
