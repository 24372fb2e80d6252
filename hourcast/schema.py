"""Column names, declared schemas and the constants that define the forecasting problem."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

Schema = dict[str, str]

CITY_KEYS = ("city_id",)
SERIES_KEYS = ("city_id", "station_id")
MEASURE_COLUMNS = (
    "temperature",
    "feels_like_temperature",
    "relative_humidity",
    "windspeed",
    "psi",
)
COUNT_COLUMNS = ("guest_users", "registered_users")
VALUE_COLUMNS = ("weather", *MEASURE_COLUMNS, *COUNT_COLUMNS)
NUMERIC_COLUMNS = ("hr", *MEASURE_COLUMNS, *COUNT_COLUMNS)

# Value columns break ties within an hour, so results do not depend on physical row order.
REPORT_ORDER = ("ts", *VALUE_COLUMNS)

# The same sort order for reports partitioned by series, which include a day number.
DAY_REPORT_ORDER = ("day", *REPORT_ORDER)

# Rows per seasonal cycle. Also the maximum lag, the warm-up length of a slice and the forecast horizon.
SEASONAL_PERIOD = 24

SERIES_SCHEMA: Schema = dict.fromkeys(SERIES_KEYS, "bigint")
WEATHER_SCHEMA: Schema = {
    "weather": "string",
    **dict.fromkeys(MEASURE_COLUMNS, "double"),
}
VALUE_SCHEMA: Schema = {**WEATHER_SCHEMA, **dict.fromkeys(COUNT_COLUMNS, "bigint")}
SOURCE_SCHEMA: Schema = {"rental_date": "string", "hr": "int", **VALUE_SCHEMA}
RAW_SCHEMA: Schema = {**SERIES_SCHEMA, **SOURCE_SCHEMA}
REPORT_SCHEMA: Schema = {**SERIES_SCHEMA, "ts": "timestamp_ntz", **VALUE_SCHEMA}
MESSAGE_SCHEMA: Schema = {"message_id": "bigint", "sent_at": "timestamp_ntz"}

TABLE_SCHEMAS: dict[str, Schema] = {
    "rental_hours": RAW_SCHEMA,
    "rental_feed": {**MESSAGE_SCHEMA, **RAW_SCHEMA},
    "rental_files": {
        "file_id": "bigint",
        **SERIES_SCHEMA,
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "csv_text": "string",
    },
    "weather_forecasts": {
        "forecast_id": "bigint",
        **SERIES_SCHEMA,
        "issued_at": "timestamp_ntz",
        "target_ts": "timestamp_ntz",
        **WEATHER_SCHEMA,
    },
    "cities": {"city_id": "bigint", "city_name": "string", "market": "string"},
    "search_grids": {
        "user_type": "string",
        "model_name": "string",
        "param_name": "string",
        "candidates": "array<double>",
    },
    "events": {"ts": "timestamp_ntz", "user_id": "bigint", "event_type": "string"},
}

# Maps each column name to its header in station CSV files.
SOURCE_HEADERS = {name: name.replace("_", "-") for name in SOURCE_SCHEMA} | {
    "rental_date": "date"
}


@dataclass(frozen=True)
class UserType:
    """A user segment with its own forecasting model and associated column names."""

    name: str
    short: str
    profile_prefix: str

    @property
    def log(self) -> str:
        return f"lg_{self.short}_user"

    @property
    def label(self) -> str:
        return f"diff_lg_{self.short}_user"

    @property
    def lag(self) -> str:
        return f"{self.short}_user_lag"

    @property
    def predicted_change(self) -> str:
        return f"pred_diff_{self.short}"

    @property
    def predicted(self) -> str:
        return f"pred_{self.short}_user"


GUEST = UserType("guest_users", "gs", "guest")
REGISTERED = UserType("registered_users", "reg", "register")
USER_TYPES = (GUEST, REGISTERED)


class SchemaError(ValueError):
    """Raised when an input column is missing or has the wrong data type."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def enforce_schema(df: DataFrame, schema: Schema, source: str) -> DataFrame:
    """Select the declared columns, or raise a SchemaError listing all missing columns and type mismatches."""
    actual_types = dict(df.dtypes)
    errors = [
        (
            f"{name} is {actual_types[name]}, expected {dtype}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, dtype in schema.items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise SchemaError(f"{source} does not match its schema: {'; '.join(errors)}")
    return (
        df
        if list(actual_types) == list(schema)
        else df.selectExpr(*(f"`{name}`" for name in schema))
    )
