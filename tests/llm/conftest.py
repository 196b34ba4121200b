import pytest

from sigsift.runtime import stored
from tests.llm.documents import EDGE_CASE_ROWS, documents, with_colliding_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge cases: nulls in every column, empty and very long texts, ties, duplicate rows and IDs, name collisions."""
    return stored(with_colliding_columns(documents(spark, EDGE_CASE_ROWS)).coalesce(3))


@pytest.fixture(scope="session")
def no_docs(spark):
    return stored(documents(spark, []))
