"""Column helpers that are safe to use with arbitrary input column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, shiftrightunsigned, xxhash64

from hourcast.frames import unused_name


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col(_quote_identifier(name))


def struct_excluding(name: str) -> Column:
    """Build a struct of all columns except ``name``. Duplicate column names are supported."""
    return expr(f"struct(* EXCEPT ({_quote_identifier(name)}))")


def utf8(name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(named(name).cast("string"), lit("")).cast("binary")


def uniform(*columns: Column) -> Column:
    """Hash the given columns to a deterministic uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / 2.0**52


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns of the same name."""
    temp_col = unused_name("record")
    df = df.withColumn(temp_col, struct_col)
    return (
        df.drop(*df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )
