"""Lossless CSV snapshots and plain CSV imports of the raw history, using the stations' source headers."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from hourcast.frames import derive, select_columns
from hourcast.functions.values import finite_or_null
from hourcast.schema import (
    MEASURE_COLUMNS,
    RAW_SCHEMA,
    SOURCE_HEADERS,
    enforce_schema,
    to_ddl,
)
from hourcast.sources.versions import CommitLog

_FILE_SCHEMA = {
    SOURCE_HEADERS.get(name, name): dtype for name, dtype in RAW_SCHEMA.items()
}

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # The default is NUL, which would be dropped from strings that also contain a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable (one task reads each file), so limit their size.
_ROWS_PER_FILE = 2_000_000


def write_snapshot(raw_df: DataFrame, root: str) -> str:
    """Publish all raw rows as CSV with headers, superseding any previous snapshot, and return the output path."""
    snapshot_df = derive(
        enforce_schema(raw_df, RAW_SCHEMA, "The raw history"),
        **{c: finite_or_null(c) for c in MEASURE_COLUMNS},
    )
    with CommitLog(raw_df.sparkSession, root).publish() as folder:
        snapshot_df.toDF(*_FILE_SCHEMA).write.options(
            **_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
        ).csv(folder.path)
    return folder.path


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Read the current snapshot as a raw table, failing on a header mismatch or malformed line."""
    reader = spark.read.schema(to_ddl(_FILE_SCHEMA)).options(
        **_CSV_OPTIONS,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        # Unquoted empty fields are always null. With the default nullValue, quoted empty strings would be too.
        nullValue=uuid.uuid4().hex,
    )
    return reader.csv(CommitLog(spark, root).current().path).toDF(*RAW_SCHEMA)


def read_series_csv(
    spark: SparkSession, path: str, city_id: int = 0, station_id: int = 0
) -> DataFrame:
    """Read a single-series CSV file of any size as a raw table.

    Columns are matched by header in any order, and extra columns are ignored. Unparseable numbers become null.
    """
    header_schema = dict.fromkeys(SOURCE_HEADERS.values(), "string")
    csv_df = enforce_schema(
        spark.read.csv(path, header=True, escape='"', enforceSchema=False),
        header_schema,
        path,
    )
    cast_exprs = {
        name: f"try_cast(`{header}` AS {RAW_SCHEMA[name]})"
        for name, header in SOURCE_HEADERS.items()
    }
    return select_columns(
        csv_df, city_id=f"{city_id}L", station_id=f"{station_id}L", **cast_exprs
    )
