"""Shared fixtures: a local Spark session, table folders and DuckDB for reference SQL."""

from __future__ import annotations

import datetime
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "rating_log",
    "heldout_ratings",
    "item_titles",
    "sheet_lines",
    "rating_lines",
    "method_timings",
]


def data_dir(name: str) -> str:
    """A table folder under ``TEST_DATA_DIR`` (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    checkpoints = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("ratewise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the tables of ``tables_dir`` as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _value(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return float(v)
    return v


def _order_key(row):
    return tuple(
        (0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row
    )


def normalize_rows(rows) -> list[tuple]:
    """Rows as sorted tuples of comparable values (timestamps as UTC ISO text)."""
    return sorted((tuple(_value(v) for v in row) for row in rows), key=_order_key)


def assert_same_rows(actual, expected, tol: float = 1e-9) -> None:
    """Equal as multisets of rows; floats within ``tol`` relative or absolute."""
    a = normalize_rows(actual)
    e = normalize_rows(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for i, (x_row, y_row) in enumerate(zip(a, e)):
        assert len(x_row) == len(y_row), (x_row, y_row)
        for j, (x, y) in enumerate(zip(x_row, y_row)):
            if isinstance(x, float) and isinstance(y, float):
                if math.isnan(x) or math.isnan(y):
                    assert math.isnan(x) and math.isnan(y), (i, j, x_row, y_row)
                else:
                    assert math.isclose(x, y, rel_tol=tol, abs_tol=tol), (i, j, x_row, y_row)
            else:
                assert x == y, (i, j, x_row, y_row)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def shuffled(df, metric: str = "shuffleRecordsWritten") -> int:
    """Run ``df`` and add up what its shuffles wrote: rows, or bytes with ``dataSize``."""
    df.collect()

    def total(node) -> int:
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return total(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return total(node.plan())
        own = node.metrics().get(metric) if kind == "ShuffleExchangeExec" else None
        below = node.children()
        return (own.get().value() if own else 0) + sum(total(below.apply(k)) for k in range(below.size()))

    return total(df._jdf.queryExecution().executedPlan())
