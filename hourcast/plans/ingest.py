"""Load uploaded CSV files into a typed table, each file exactly once."""

from pyspark.sql import DataFrame, SparkSession

from hourcast.concurrency import run_concurrently
from hourcast.frames import create_local_df, select_columns
from hourcast.schema import (
    REPORT_SCHEMA,
    SERIES_SCHEMA,
    TABLE_SCHEMAS,
    Schema,
    enforce_schema,
    to_ddl,
)
from hourcast.sources.uploads import validate_files, validate_lines
from hourcast.sources.versions import CommitLog

_LINE_ID = {"file_id": "bigint", "line_no": "bigint"}
ACCEPTED_SCHEMA = {**_LINE_ID, **REPORT_SCHEMA}
REJECTED_LINE_SCHEMA = {
    **_LINE_ID,
    **SERIES_SCHEMA,
    "reason": "string",
    "line": "string",
}
LEDGER_SCHEMA = {**TABLE_SCHEMAS["rental_files"], "status": "string"}

_LEDGER, _ACCEPTED, _REJECTED = _TABLES = (
    "files",
    "lines/accepted=true",
    "lines/accepted=false",
)


class UploadStore:
    """Storage for accepted lines, quarantined lines and a ledger of processed files.

    Each load commits all three tables atomically, so an interrupted load is safe to retry.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions = CommitLog(spark, root)

    @property
    def loads(self) -> list[str]:
        """The folder names of the committed loads."""
        return self.versions.record.get("folders", [])

    def load(self, uploads: DataFrame) -> None:
        """Ingest the uploads whose ``file_id`` is not in the ledger yet."""
        uploads = enforce_schema(uploads, TABLE_SCHEMAS["rental_files"], "The uploads")
        if self.loads:
            uploads = uploads.join(self.ledger(), "file_id", "left_anti")
            if uploads.isEmpty():
                return
        files = select_columns(
            validate_files(uploads),
            *(column for column in LEDGER_SCHEMA if column != "csv_text"),
            csv_text="IF(status = 'ok', NULL, csv_text)",
        )
        lines = select_columns(
            validate_lines(uploads),
            *ACCEPTED_SCHEMA,
            accepted="verdict = 'accepted'",
            reason="nullif(verdict, 'accepted')",
            line="IF(verdict = 'accepted', NULL, line)",
        )
        load_name = self.versions.new_folder_name()
        folder = self.versions.root / load_name
        run_concurrently(
            self.spark,
            lambda: files.write.parquet((folder / _LEDGER).path),
            lambda: lines.write.partitionBy("accepted").parquet(
                (folder / "lines").path
            ),
        )
        existing = self._loads_by_table()
        added = self._find_tables([load_name])
        self.versions.commit(
            [*self.loads, load_name],
            tables={table: existing[table] + added[table] for table in _TABLES},
        )

    def accepted(self) -> DataFrame:
        """Return one typed row per accepted line."""
        return self._read(_ACCEPTED, ACCEPTED_SCHEMA)

    def rejected_lines(self) -> DataFrame:
        """Return the rejected lines of valid files, with their raw text and rejection reason."""
        return self._read(_REJECTED, REJECTED_LINE_SCHEMA)

    def rejected_files(self) -> DataFrame:
        """Return the files that failed file-level validation, with their raw text and status."""
        return self.ledger().filter("status != 'ok'")

    def ledger(self) -> DataFrame:
        """Return the ledger of all processed files."""
        return self._read(_LEDGER, LEDGER_SCHEMA)

    def _find_tables(self, loads: list[str]) -> dict[str, list[str]]:
        return {
            table: [
                load for load in loads if (self.versions.root / load / table).exists()
            ]
            for table in _TABLES
        }

    def _loads_by_table(self) -> dict[str, list[str]]:
        """Return the loads that wrote to each table. Commit metadata stores this to avoid per-load existence checks."""
        return self.versions.record.get("tables") or self._find_tables(self.loads)

    def _read(self, table: str, schema: Schema) -> DataFrame:
        paths = [
            (self.versions.root / load / table).path
            for load in self._loads_by_table()[table]
        ]
        return (
            self.spark.read.schema(to_ddl(schema)).parquet(*paths)
            if paths
            else create_local_df(self.spark, [], schema)
        )
