"""Helpers for comparing results."""

import codecs
import inspect
import math
import pkgutil
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chatterloom import plans
from chatterloom.sources.warehouse import Snapshot

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries_with_sql() -> dict[Query, str]:
    """Map public queries to the matching upper-case constants in their sibling `*_sql` modules."""
    sql_by_query = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module.name.endswith("_sql"):
            statements = vars(import_module(module.name))
            query_module = import_module(module.name.removesuffix("_sql"))
            for name, query in inspect.getmembers(query_module, inspect.isfunction):
                if name.upper() in statements and not name.startswith("_"):
                    sql_by_query[query] = statements[name.upper()]
    return sql_by_query


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def collect_as_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    return {row[key_col]: row[value_col] for row in df.collect()}


def get_max_rows_by_operator(df: DataFrame) -> dict[str, int]:
    """Execute a query and return the maximum output row count for each physical operator type."""
    df.collect()
    max_rows = {}
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name = node.nodeName().strip()
        children = node.children()
        metric = node.metrics().get("numOutputRows")
        if metric.isDefined():
            max_rows[name] = max(max_rows.get(name, 0), metric.get().value())
        stack += map(children.apply, range(children.size()))
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
    return max_rows


def read_report_lines(snapshot: Snapshot, name: str) -> list[str]:
    """Read a report's lines, asserting it is a single CSV file with a UTF-8 BOM for spreadsheets."""
    (path,) = Path(*snapshot.locations(name)).glob("*.csv")
    assert path.read_bytes().startswith(codecs.BOM_UTF8)
    return path.read_text("utf-8-sig").splitlines()


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that the rows match, ignoring row order and allowing for floating-point error."""
    actual, expected = list(actual), list(expected)
    assert len(actual) == len(expected)
    if not actual:
        return
    assert list(actual[0]) == list(expected[0])
    sorted_rows = (
        sorted((tuple(row.values()) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_rows):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


class Dataset:
    """A directory of input tables that caches results so each query or SQL statement runs at most once."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark, self.folder = spark, folder
        self._threads = ThreadPoolExecutor(4)
        self._results: dict[Query, Future] = {}
        self._answers: dict[str, list[dict]] = {}
        self._database = duckdb.connect()
        for path in folder.glob("*.parquet"):
            self._database.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")

    def start(self, queries: Iterable[Query]) -> None:
        """Submit queries ahead of their tests, running a few at once as none saturates the machine."""
        for query in queries:
            if query not in self._results:
                self._results[query] = self._threads.submit(self._run, query)

    def rows(self, query: Query) -> list[dict]:
        self.start([query])
        return self._results[query].result().to_pylist()

    def sql(self, statement: str) -> list[dict]:
        if statement not in self._answers:
            relation = self._database.sql(statement)
            columns = relation.columns
            self._answers[statement] = [
                dict(zip(columns, row)) for row in relation.fetchall()
            ]
        return self._answers[statement]

    def close(self) -> None:
        self._threads.shutdown(cancel_futures=True)

    def _run(self, query: Query) -> pa.Table:
        return query(self.spark, str(self.folder)).toArrow()


def _same_value(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> list:
    exact_values = [value for value in row if not isinstance(value, float)]
    rounded_floats = [round(value, 6) for value in row if isinstance(value, float)]
    return [
        (value is not None, type(value).__name__, value)
        for value in exact_values + rounded_floats
    ]
