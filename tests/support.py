"""Helpers for building small test inputs and comparing results independently of time zone."""

import json
import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickweir.defaults import TICK_TOPIC
from tickweir.functions.instants import EPOCH
from tickweir.plans.catalog import load_sql
from tickweir.sources.dataset import TABLES, table_path

START = datetime(2024, 3, 10, tzinfo=timezone.utc)
FINE_SLICE_WIDTH = timedelta(seconds=150)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def tick(
    symbol: str | None,
    second: float,
    price: float | None,
    volume: float | None = 1.0,
    delay: float = 0,
) -> tuple:
    """Build a tick row traded at ``second`` and received ``delay`` seconds later."""
    return (
        at(second),
        (at(second) - EPOCH) // timedelta(milliseconds=1),
        symbol,
        price,
        volume,
        at(second + delay),
    )


def make_trade_frame(*trades: object) -> str:
    return json.dumps({"type": "trade", "data": trades})


def make_record(
    partition: int,
    offset: int,
    value: tuple | bytes | None,
    second: float = 0,
    topic: str = TICK_TOPIC,
) -> tuple:
    """Build a record sent at ``second`` from raw bytes or a tick, serialized as an external producer would."""
    if isinstance(value, tuple):
        field_names = (
            "timestamp",
            "timestamp_ms",
            "symbol",
            "price",
            "volume",
            "received_at",
        )
        value = json.dumps(
            dict(zip(field_names, value)), default=datetime.isoformat
        ).encode()
    return topic, partition, offset, None, value, at(second)


def get_data_dir(name: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def run_sql(job_name: str, folder: str) -> pa.Table:
    """Run a job's reference SQL in DuckDB against the tables in ``folder``."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = table_path(folder, table)
            file_pattern = f"{path}/*.parquet" if Path(path).is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(load_sql(job_name)).to_arrow_table()


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps converted to UTC datetimes."""
    table = _normalize_to_utc(
        result.toArrow() if isinstance(result, DataFrame) else result
    )
    table = table.select(list(columns)) if columns else table
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_rows_equal(
    result: DataFrame | pa.Table, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the result has exactly the expected rows in any order, comparing floats with a relative tolerance."""
    actual, expected = rows(result), sorted(map(tuple, expected), key=_sort_key)
    mismatches = [
        (a, b)
        for a, b in zip(actual, expected)
        if a != b and not _close(a, b, tolerance)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual)} rows differ (expected {len(expected)}): {mismatches[:2]}"
    assert len(actual) == len(
        expected
    ), f"unmatched: {(actual[len(expected):] or expected[len(actual):])[:3]}"


def assert_tables_equal(
    result: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both tables have the same column names, types and rows."""
    tables = [
        _normalize_to_utc(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (result, expected)
    ]
    schemas = [[(field.name, field.type) for field in table.schema] for table in tables]
    assert schemas[0] == schemas[1], schemas
    assert_rows_equal(tables[0], rows(tables[1]), tolerance)


def get_output_row_counts(df: DataFrame) -> list[tuple[str, int]]:
    """Return ``(operator, numOutputRows)`` for each plan node with that metric, root first. Execute ``df`` beforehand."""

    def walk(node) -> Iterator[tuple[str, int]]:
        name, children = node.nodeName(), node.children()
        if node.metrics().contains("numOutputRows"):
            yield name.split()[0], node.metrics().apply("numOutputRows").value()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            yield from walk(
                node.plan() if name.endswith("QueryStage") else node.executedPlan()
            )
        for i in range(children.size()):
            yield from walk(children.apply(i))

    return list(walk(df._jdf.queryExecution().executedPlan()))


@contextmanager
def writing_tasks(spark: SparkSession, folder: Path) -> Iterator[list[tuple[int, int]]]:
    """Capture ``(records written, peak execution memory in bytes)`` for each task that writes output.

    The yielded list is populated from a Spark event log when the block exits.
    """
    folder.mkdir()
    jvm = spark._jvm
    sc = spark._jsc.sc()
    task_metrics = []
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        log_conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield task_metrics
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_bytes().splitlines()):
        if (metrics := event.get("Task Metrics")) and (
            n_written := metrics["Output Metrics"]["Records Written"]
        ):
            task_metrics.append((n_written, metrics["Peak Execution Memory"]))


def _normalize_to_utc(table: pa.Table) -> pa.Table:
    utc_type = pa.timestamp("us", "UTC")
    columns = [
        column.cast(utc_type) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _sort_key(row: tuple) -> list:
    """Sort by non-float values first, so floating-point error cannot reorder rows that have a key."""
    exact_keys = [
        (False, 0) if value is None or isinstance(value, float) else (True, value)
        for value in row
    ]
    floats = {i: value for i, value in enumerate(row) if isinstance(value, float)}
    return [
        exact_keys,
        [
            (i, 1, 0) if math.isnan(value) else (i, 0, value)
            for i, value in floats.items()
        ],
    ]


def _close(actual: tuple, expected: tuple, tolerance: float) -> bool:
    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, (int, float)):
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance * 1e-3) or (
                math.isnan(a) and math.isnan(b)
            )
        return a == b

    return len(actual) == len(expected) and all(map(values_match, actual, expected))
