import pytest


@pytest.fixture(scope="session")
def documents_of(spark):
    """Build a documents table from (doc_id, text) pairs, with a column that clashes with results."""

    def build(rows, schema="doc_id bigint, text string"):
        return spark.createDataFrame(rows, schema).selectExpr("*", "'x' AS score", "1 AS length", "2 AS kept")

    return build
