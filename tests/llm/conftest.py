from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame


@pytest.fixture(scope="session")
def documents(frame) -> Callable[..., DataFrame]:
    """Return a factory for (doc_id, text) documents, adding columns that reuse internal names."""
    extra_cols = (
        "start",
        "size",
        "row",
        "block",
        "spans",
        "score",
        "ids",
        "shard",
        "n_words",
    )
    schema = ", ".join(
        ["doc_id long", "text string", *(f"{name} string" for name in extra_cols)]
    )
    return lambda *rows: frame(schema, *((*row, *extra_cols) for row in rows))


@pytest.fixture(scope="session")
def corpus(dataset) -> dict[int, str]:
    """Return the test documents' texts keyed by `doc_id`, in ascending ID order."""
    rows = dataset.sql("SELECT doc_id, text FROM documents ORDER BY doc_id")
    return {row["doc_id"]: row["text"] for row in rows}
