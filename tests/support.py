"""Helpers that build small inputs and compare results."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from hourcast.frames import create_local_df
from hourcast.queries import catalogue
from hourcast.queries.plain_sql import load_statement
from hourcast.schema import RAW_SCHEMA, TABLE_SCHEMAS
from hourcast.sources.versions import CommitLog

Rows = DataFrame | pa.Table | list[dict]

# A Monday.
START = datetime(2024, 1, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def at_hour(hour: float) -> datetime:
    """Return the timestamp ``hour`` hours after ``START``."""
    return START + timedelta(hours=hour)


def report(hour: int, **changes) -> dict:
    """Build a valid raw row for the given hour, with optional field overrides."""
    return {
        "city_id": 1,
        "station_id": 1,
        "rental_date": at_hour(hour).date().isoformat(),
        "hr": at_hour(hour).hour,
        "weather": "clear",
        "temperature": 60.0,
        "feels_like_temperature": 62.0,
        "relative_humidity": 50.0,
        "windspeed": 5.0,
        "psi": 20.0,
        "guest_users": hour,
        "registered_users": 10 * hour,
        **changes,
    }


def make_message(message_id: int, sent_hour: float, hour: int, **changes) -> dict:
    """Build a feed message for the given hour."""
    return {
        "message_id": message_id,
        "sent_at": at_hour(sent_hour),
        **report(hour, **changes),
    }


def make_raw_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return create_local_df(spark, rows, RAW_SCHEMA)


def write_rows(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write rows as one Parquet file with the schema of the given input table."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLE_SCHEMAS[table_name].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def to_records(df: DataFrame, *sort_cols: str) -> list[dict]:
    """Collect rows as dictionaries, sorted by the given columns."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in sort_cols]
    )


def column(df: DataFrame, name: str, *sort_cols: str) -> list:
    return [row[name] for row in to_records(df, *sort_cols)]


def run_sql(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return pa.table(conn.sql(load_statement(name)))


@cache
def query_result(spark: SparkSession, data_dir: str, name: str) -> pa.Table:
    """Run the named query and cache its result for reuse across tests."""
    return catalogue()[name](spark, data_dir).toArrow()


def _as_table(rows: Rows) -> pa.Table:
    if isinstance(rows, DataFrame):
        return rows.toArrow()
    return pa.Table.from_pylist(rows) if isinstance(rows, list) else rows


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared within ``tolerance``."""
    actual, expected = _as_table(actual), _as_table(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not len(actual):
        return
    assert sorted(actual.column_names) == sorted(expected.column_names)
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]

    def sort_rows(table: pa.Table) -> pa.Table:
        keys = {name: table[name] for name in exact_cols}
        keys |= {name: pc.round(table[name].cast("double"), 6) for name in float_cols}
        return table.take(
            pc.sort_indices(pa.table(keys), [(name, "ascending") for name in keys])
        )

    actual, expected = sort_rows(actual), sort_rows(expected)
    for name in [*exact_cols, *float_cols]:
        actual_col = actual[name]
        expected_col = expected[name].cast(actual[name].type)
        if name in float_cols:
            is_equal = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=tolerance,
                atol=tolerance,
            )
        else:
            is_equal = pc.equal(actual_col, expected_col).fill_null(False).to_numpy()
        mismatch = np.flatnonzero(
            ~(
                is_equal
                | pc.and_(actual_col.is_null(), expected_col.is_null()).to_numpy()
            )
        )[:1]
        assert not len(
            mismatch
        ), f"{name} differs:\n{actual.take(mismatch).to_pylist()}\n{expected.take(mismatch).to_pylist()}"


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a Spark session config value."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def stop_at_commit(root: str) -> Iterator[None]:
    """Simulate a job failure after files are written under ``root`` but before they are committed."""
    original_commit = CommitLog.commit

    def interrupt_commit(commit_log: CommitLog, *args, **kwargs) -> None:
        if commit_log.root.path == root:
            raise InterruptedError("stopped for the test")
        original_commit(commit_log, *args, **kwargs)

    with patch.object(CommitLog, "commit", interrupt_commit):
        yield


@contextmanager
def partitions_opened() -> Iterator[set[str]]:
    """Record ``<table>/part=<n>`` for every stored partition opened within the context."""
    partitions = set()
    original_parquet = DataFrameReader.parquet

    def track_read(reader: DataFrameReader, *paths: str) -> DataFrame:
        partitions.update(
            "/".join(path.split("/")[-3::2]) for path in paths if "/part=" in path
        )
        return original_parquet(reader, *paths)

    with patch.object(DataFrameReader, "parquet", track_read):
        yield partitions
