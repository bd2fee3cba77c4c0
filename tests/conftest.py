import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from chatterloom.session import build_session
from chatterloom.sources.schemas import TABLES, to_ddl
from chatterloom.sources.tables import WordLists, create_small_table
from chatterloom.sources.warehouse import Warehouse
from tests.support import Dataset


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a local Spark session that retries failed tasks, as a cluster would."""
    session = build_session(
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "3",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.driver.memory": "6g",
            # Tests run many short queries, for which the C2 JIT compiler only adds overhead.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def frame(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows of values."""
    return lambda schema, *rows: create_small_table(spark, rows, schema)


@pytest.fixture(scope="session")
def table(frame) -> Callable[..., DataFrame]:
    """Return a factory that builds an input table from dict rows. Omitted columns are null."""

    def make_table(name: str, *rows: dict) -> DataFrame:
        columns = TABLES[name]
        return frame(
            to_ddl(columns), *([row.get(column) for column in columns] for row in rows)
        )

    return make_table


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def dataset(spark, data_root) -> Iterator[Dataset]:
    """Provide the mid-sized test dataset, which is large enough to train the models."""
    tables = Dataset(spark, data_root / "sf0.01")
    yield tables
    tables.close()


@pytest.fixture(scope="session")
def lists(frame) -> WordLists:
    """Provide word lists small enough to compute expected results by hand."""
    cues = [
        ("the", "en", 4),
        ("a", "en", 1),
        ("a", "es", 1),
        ("muy", "es", 3),
        ("und", "de", 4),
    ]
    stop_words = [("the", "english"), ("the", "chatter"), ("very", "english")]
    # Columns: term, valence, polarity, subjectivity, boost, negation flag.
    lexicon = [
        ("good", 2.0, 0.5, 0.5, None, False),
        ("bad", -2.0, -1.0, None, None, False),
        ("plain", 0.0, 0.0, 1.0, None, False),
        ("very", None, None, None, 0.3, False),
        *(
            (negation, None, None, None, None, True)
            for negation in ("not", "never", "isn't")
        ),
    ]
    table_rows = {
        "language_cues": cues,
        "stop_words": stop_words,
        "sentiment_lexicon": lexicon,
    }
    tables = {
        name: frame(to_ddl(TABLES[name]), *rows) for name, rows in table_rows.items()
    }
    return WordLists(tables.get)


@pytest.fixture(scope="session")
def check(frame) -> Callable[[Column, dict], None]:
    """Return a helper that asserts the expected result of an expression for each `text` value."""

    def assert_results(expression: Column, expected: dict) -> None:
        input_df = frame("text string", *zip(expected))
        assert dict(input_df.select("text", expression).collect()) == expected

    return assert_results
