"""Edge-case input fixtures that every operator must handle."""

import pytest

from tests.llm.corpus import make_edge_case_rows, table, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return edge-case documents with extra columns that conflict with internal column names."""
    return with_conflicting_columns(table(spark, "documents", make_edge_case_rows()))


@pytest.fixture(scope="session")
def no_docs(spark):
    """Return an empty documents DataFrame."""
    return table(spark, "documents", [])
