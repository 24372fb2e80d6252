"""Parse station CSV uploads by header and validate every file and line.

Spark's CSV reader binds columns by position, silently repairs malformed quoting and does not provide
line numbers, so the files are read as text and parsed with string expressions instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hourcast.frames import aggregate, derive, select_columns, text
from hourcast.functions.values import finite_or_null
from hourcast.operators.layout import Groups
from hourcast.operators.validation import FINITE_VALUES, validate_rows
from hourcast.schema import (
    COUNT_COLUMNS,
    MEASURE_COLUMNS,
    NUMERIC_COLUMNS,
    SERIES_KEYS,
    SOURCE_HEADERS,
    SOURCE_SCHEMA,
)
from hourcast.sources.scratch import materialize

# Lines from files above this size are repartitioned across the cluster before parsing.
LARGE_FILE_BYTES = 8 * 2**20

LINE_VERDICTS = ("bad_shape", "bad_number", "bad_time", "accepted")

# Possessive quantifiers keep matching linear in the length of a line.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_INTEGER_PATTERN = r"-?\d++"
_DECIMAL_PATTERN = r"-?\d++(?:\.\d++)?+"


def read_upload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read files stored as ``city_id=<n>/station_id=<n>/<name>`` into the uploads table schema.

    The file ID is a hash of the series keys, file name and content, so it is stable if the folder moves.
    """
    schema = """path string, modificationTime timestamp, length bigint, content binary,
        city_id bigint, station_id bigint"""
    return select_columns(
        spark.read.format("binaryFile").schema(schema).load(folder),
        file_id="xxhash64(city_id, station_id, _metadata.file_name, content)",
        city_id="city_id",
        station_id="station_id",
        file_name="substring_index(path, '/', -1)",
        received_at="CAST(modificationTime AS TIMESTAMP_NTZ)",
        csv_text="CAST(content AS STRING)",
    )


def _fields(line: str) -> str:
    """Build SQL that splits a line into raw fields, or null if quoting is malformed. Fields cannot contain newlines."""
    return rf"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
        WHEN {line} RLIKE r'\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z' THEN regexp_extract_all(',' || {line}, r',{_FIELD_PATTERN}') END"""


def _unquote(field: str) -> str:
    """Build SQL that unquotes and unescapes a field. Quotes are literal unless the field starts with one."""
    inner = f"substr({field}, 2, length({field}) - 2)"
    return f"""IF(startswith({field}, '"'), replace({inner}, '""', '"'), {field})"""


def _fits_double(field: str) -> str:
    """Build a predicate checking that a plain decimal is null or fits a double. Values under 300 digits always fit."""
    return f"(coalesce(octet_length({field}), 0) < 300 OR {finite_or_null(f'try_cast({field} AS DOUBLE)')} IS NOT NULL)"


def _all_match(fields: Sequence[str], pattern: str) -> str:
    """Build a predicate checking all non-null fields against a numeric pattern in a single regex match."""
    return rf"concat_ws('\n', '0', {', '.join(fields)}) RLIKE r'\A0(?:\n{pattern})*+\z'"


def validate_files(uploads_df: DataFrame) -> DataFrame:
    """Add each upload's physical ``lines``, ``header``, ``data_lines`` count and validation ``status``."""
    text_without_bom = r"regexp_replace(coalesce(csv_text, ''), r'\A\x{FEFF}', '')"
    files_df = derive(uploads_df, lines=rf"split({text_without_bom}, r'\r?\n', -1)")
    files_df = derive(files_df, filled_lines="array_remove(lines, '')")
    files_df = derive(
        files_df,
        first_line="get(filled_lines, 0)",
        data_lines="greatest(size(filled_lines) - 1L, 0)",
    )
    files_df = derive(
        files_df,
        header=f"transform({_fields('first_line')}, field -> {_unquote('field')})",
    )
    required_headers = f"array({', '.join(map(text, SOURCE_HEADERS.values()))})"
    return derive(
        files_df,
        status=f"""CASE WHEN first_line IS NULL THEN 'empty'
            WHEN forall({required_headers}, name -> size(header) - size(array_remove(header, name)) = 1) THEN 'ok'
            ELSE 'bad_header' END""",
        places=f"transform({required_headers}, name -> int(array_position(header, name)) - 1)",
    )


def _explode_data_lines(uploads_df: DataFrame) -> DataFrame:
    files_df = select_columns(
        validate_files(uploads_df),
        "file_id",
        *SERIES_KEYS,
        "places",
        width="size(header)",
        header_no="array_position(lines, first_line)",
        lines="IF(status = 'ok', lines, NULL)",
    )
    # An outer explode prevents Catalyst from repeating the header check in an inferred filter.
    lines_df = select_columns(
        files_df, "* EXCEPT (lines)", "posexplode_outer(lines) AS (offset, line)"
    )
    lines_df = lines_df.filter("offset >= header_no AND line != ''")
    return select_columns(
        lines_df,
        "file_id",
        *SERIES_KEYS,
        "places",
        "width",
        "line",
        line_no="offset + 1L",
    )


def validate_lines(
    uploads_df: DataFrame, large_file_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Return the raw text, ``verdict`` and typed values of each data line in files with a valid header."""
    is_large = f"octet_length(csv_text) > {large_file_bytes}"
    lines_df = _explode_data_lines(uploads_df.filter(f"NOT {is_large}")).unionByName(
        _explode_data_lines(uploads_df.filter(is_large)).repartition(
            "file_id", "line_no"
        )
    )
    id_columns = ("file_id", "line_no", *SERIES_KEYS, "line")
    lines_df = select_columns(
        derive(lines_df, fields=_fields("line")),
        *id_columns,
        well_formed="size(fields) <=> width",
        **{
            name: f"get(fields, places[{index}])"
            for index, name in enumerate(SOURCE_HEADERS)
        },
    )
    lines_df = derive(lines_df, **{name: _unquote(name) for name in SOURCE_HEADERS})
    lines_df = derive(
        lines_df,
        **{
            name: f"IF({name} IN ('', 'NA', 'NaN'), NULL, {name})"
            for name in SOURCE_HEADERS
        },
    )
    numeric_checks = [
        _all_match(["hr", *COUNT_COLUMNS], _INTEGER_PATTERN),
        _all_match(MEASURE_COLUMNS, _DECIMAL_PATTERN),
        *(
            f"({name} IS NULL OR try_cast({name} AS BIGINT) IS NOT NULL)"
            for name in COUNT_COLUMNS
        ),
        *map(_fits_double, MEASURE_COLUMNS),
    ]
    typed_df = derive(
        lines_df,
        flaw=f"CASE WHEN NOT well_formed THEN 'bad_shape' WHEN NOT ({' AND '.join(numeric_checks)}) THEN 'bad_number' END",
        **{
            name: f"try_cast({name} AS {SOURCE_SCHEMA[name]})"
            for name in NUMERIC_COLUMNS
        },
    )
    verdict_expr = "coalesce(flaw, IF(verdict = 'valid', 'accepted', 'bad_time'))"
    return select_columns(
        validate_rows(typed_df),
        *id_columns,
        "ts",
        verdict=verdict_expr,
        **FINITE_VALUES,
    )


def audit_files(uploads_df: DataFrame) -> DataFrame:
    """Return each upload's status, line counts by verdict and, for duplicates, the original file ID."""
    files_df = select_columns(
        validate_files(uploads_df),
        "file_id",
        *SERIES_KEYS,
        "status",
        "data_lines",
        digest="sha2(coalesce(csv_text, ''), 256)",
    )
    digest_groups = Groups.of(materialize(files_df), [*SERIES_KEYS, "digest"])
    files_df = digest_groups.apply(
        lambda df, layout: layout.attach(df, original="min(file_id)")
    )
    counts_df = aggregate(
        validate_lines(uploads_df),
        ["file_id"],
        **{verdict: f"count_if(verdict = '{verdict}')" for verdict in LINE_VERDICTS},
    )
    return select_columns(
        files_df.join(counts_df, "file_id", "left"),
        "file_id",
        *SERIES_KEYS,
        "status",
        "data_lines",
        **{verdict: f"coalesce({verdict}, 0)" for verdict in LINE_VERDICTS},
        copy_of="IF(status != 'empty' AND original != file_id, original, NULL)",
    )
