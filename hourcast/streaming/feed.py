"""Streaming ingestion and materialized views for the hourly report feed."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession

from hourcast.concurrency import run_concurrently
from hourcast.frames import aggregate, derive, select_columns
from hourcast.functions.calendar import date_of
from hourcast.operators.cleaning import apply_repairs, plan_repairs
from hourcast.operators.revisions import (
    CITY_DATE,
    HOUR,
    SERIES_DATE,
    city_days,
    city_hour_moments,
    current_reports,
    day_on_day_errors,
    open_stretches,
    pool_moments,
    repair_messages,
)
from hourcast.operators.validation import group_hourly_series, get_invalid_rows
from hourcast.schema import (
    COUNT_COLUMNS,
    MESSAGE_SCHEMA,
    REPORT_SCHEMA,
    SERIES_KEYS,
    SERIES_SCHEMA,
    VALUE_SCHEMA,
    Schema,
)
from hourcast.sources.messages import append_unseen, quarantine_table
from hourcast.sources.scratch import materialize
from hourcast.sources.versions import (
    PartitionedTable,
    partition_by_days,
    partition_by_series,
    partition_by_weekdays,
)
from hourcast.streaming.job import StreamingJob

_LOG_SCHEMA = {**MESSAGE_SCHEMA, **REPORT_SCHEMA}
_CITY_DATE_SCHEMA = {"city_id": "bigint", "rental_date": "date"}
_SLOT_SCHEMA = {
    "city_id": "bigint",
    "user_type": "string",
    "weekday": "int",
    "hr": "int",
}
_MEAN_SCHEMA = {"n": "bigint", "mean": "double"}
_EXTREMES_SCHEMA = {"min_users": "bigint", "max_users": "bigint"}
_COMPLETE_REPORT_BOUNDS_SCHEMA = {
    **SERIES_SCHEMA,
    "rental_date": "date",
    "first_intact": "timestamp_ntz",
    "last_intact": "timestamp_ntz",
}


class FeedIngest(StreamingJob):
    """Repair valid messages and append them to a log, and quarantine invalid ones."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.log = PartitionedTable(
            spark, f"{root}/messages", _LOG_SCHEMA, partition_by_days(spark, "ts")
        )
        self.quarantine = quarantine_table(spark, f"{root}/quarantine")

    def absorb(self, batch_df):
        run_concurrently(
            self.spark,
            lambda: append_unseen(self.log, repair_messages(batch_df)),
            lambda: append_unseen(self.quarantine, get_invalid_rows(batch_df)),
        )

    def read(self):
        return self.log.read()


class FeedView(FeedIngest):
    """A materialized view over the message log.

    Rows affected by a batch are recomputed from the log rather than adjusted with deltas, so results
    do not depend on superseded reports or arrival order.
    """

    schema: Schema

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = PartitionedTable(
            spark, f"{root}/table", self.schema, self.partitioning()
        )

    @abstractmethod
    def partitioning(self) -> str:
        """Return the partition expression for a new table."""

    @abstractmethod
    def affected(self, messages_df: DataFrame) -> DataFrame:
        """Return the distinct keys that the given messages can affect."""

    @abstractmethod
    def update(self, keys_df: DataFrame) -> None:
        """Recompute the stored rows for the given keys."""

    def absorb(self, batch_df):
        ingest_batch = super().absorb
        _, keys_df = run_concurrently(
            self.spark,
            lambda: ingest_batch(batch_df),
            lambda: materialize(self.affected(repair_messages(batch_df))),
        )
        self.update(keys_df)

    def read(self):
        return self.table.read()

    def reports_on(self, city_dates_df: DataFrame) -> DataFrame:
        """Return the latest reports for the given cities and dates."""
        log_df = derive(
            self.log.read_near(select_columns(city_dates_df, ts="rental_date")),
            rental_date=date_of("ts"),
        )
        return current_reports(log_df.join(city_dates_df, list(CITY_DATE), "left_semi"))


def _distinct_city_dates(df: DataFrame, ts_col: str, *day_offsets: int) -> DataFrame:
    """Return the distinct (city, date) pairs after shifting each date by every offset in ``day_offsets``."""
    date_exprs = ", ".join(
        f"date_add({date_of(ts_col)}, {offset})" for offset in day_offsets
    )
    return select_columns(
        df, "city_id", rental_date=f"explode(array({date_exprs}))"
    ).distinct()


class LatestHours(FeedView):
    """The latest report for each series and hour."""

    schema = {
        **SERIES_SCHEMA,
        "ts": "timestamp_ntz",
        **MESSAGE_SCHEMA,
        **VALUE_SCHEMA,
        "versions": "bigint",
    }

    def partitioning(self):
        return partition_by_days(self.spark, "ts")

    def affected(self, messages_df):
        return select_columns(messages_df, *HOUR).distinct()

    def update(self, keys_df):
        self.table.replace(
            keys_df,
            current_reports(
                self.log.read_near(keys_df).join(keys_df, list(HOUR), "left_semi")
            ),
        )


class DailyDemand(FeedView):
    """Demand and reporting coverage per city and date."""

    schema = {
        **_CITY_DATE_SCHEMA,
        **dict.fromkeys(
            ["n_hours", "n_stations", "sparse_stations", *COUNT_COLUMNS, "target"],
            "bigint",
        ),
    }

    def partitioning(self):
        return partition_by_days(self.spark, "rental_date")

    def affected(self, messages_df):
        return _distinct_city_dates(messages_df, "ts", 0)

    def update(self, keys_df):
        self.table.replace(keys_df, city_days(self.reports_on(keys_df)))


class ForecastErrors(FeedView):
    """Error metrics for a seasonal naive (previous-day) forecast, per city and date."""

    schema = {
        **_CITY_DATE_SCHEMA,
        "n_scored": "bigint",
        **dict.fromkeys(["mean_actual", "bias", "rmse"], "double"),
    }

    def partitioning(self):
        return partition_by_days(self.spark, "rental_date")

    def affected(self, messages_df):
        return _distinct_city_dates(messages_df, "ts", 0, 1)

    def update(self, keys_df):
        errors_df = day_on_day_errors(
            self.reports_on(_distinct_city_dates(keys_df, "rental_date", -1, 0))
        )
        self.table.replace(
            keys_df, errors_df.join(keys_df, list(CITY_DATE), "left_semi")
        )


class SeasonalProfile(FeedView):
    """Demand statistics per city, weekday and hour.

    Partial aggregates are also stored per date, so a correction rereads only that date's reports and
    that weekday's aggregates instead of the reports for every week.
    """

    schema = {**_SLOT_SCHEMA, **_MEAN_SCHEMA, "std": "double", **_EXTREMES_SCHEMA}

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = {
            **_CITY_DATE_SCHEMA,
            **_SLOT_SCHEMA,
            **_MEAN_SCHEMA,
            "variance": "double",
            **_EXTREMES_SCHEMA,
        }
        self.moments = PartitionedTable(
            spark,
            f"{root}/weekday_moments",
            schema,
            partition_by_weekdays(spark, "rental_date"),
        )

    def partitioning(self):
        return "weekday"

    def affected(self, messages_df):
        return _distinct_city_dates(messages_df, "ts", 0)

    def update(self, keys_df):
        if self.moments.is_empty and not self.table.is_empty:
            keys_df = materialize(self.affected(self.log.read()))
        self.moments.replace(keys_df, city_hour_moments(self.reports_on(keys_df)))
        weekdays_df = select_columns(
            keys_df, "city_id", weekday="weekday(rental_date)"
        ).distinct()
        moments_df = self.moments.read(self.moments.partitions_in_phase(keys_df, 7))
        self.table.replace(
            weekdays_df,
            pool_moments(
                moments_df.join(weekdays_df, weekdays_df.columns, "left_semi")
            ),
        )


class CleanSeries(FeedView):
    """The gap-filled hourly series for each station.

    A small index table stores the first and last complete report time per series and date. It is enough to determine
    which time ranges a batch can affect, so only those partitions are read from the log and the output table.
    """

    schema = {**REPORT_SCHEMA, "is_filled": "boolean"}

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.dates = PartitionedTable(
            spark,
            f"{root}/dates",
            _COMPLETE_REPORT_BOUNDS_SCHEMA,
            partition_by_series(spark),
        )

    def partitioning(self):
        return partition_by_days(self.spark, "ts")

    def affected(self, messages_df):
        return select_columns(
            messages_df, *SERIES_KEYS, rental_date=date_of("ts")
        ).distinct()

    def update(self, keys_df):
        if self.dates.is_empty and not self.table.is_empty:
            keys_df = materialize(self.affected(self.log.read()))
        date_index_df = self.dates.read_near(keys_df).join(
            keys_df, list(SERIES_KEYS), "left_semi"
        )
        ranges_df = materialize(open_stretches(date_index_df, keys_df))
        range_keys = [*SERIES_KEYS, "stretch"]
        is_in_range = (
            "(after IS NULL OR ts > after) AND (before IS NULL OR ts < before)"
        )

        def read_affected_ranges(table: PartitionedTable) -> DataFrame:
            df = derive(
                table.read_near(select_columns(ranges_df, ts="rental_date")),
                rental_date=date_of("ts"),
            )
            return df.join(ranges_df, list(SERIES_DATE))

        reports_df = materialize(
            current_reports(read_affected_ranges(self.log), "stretch")
        )
        cleaned_groups = (
            group_hourly_series(reports_df, range_keys)
            .pipe(plan_repairs)
            .pipe(apply_repairs)
        )
        bounds_df = ranges_df.drop("rental_date").distinct()
        updated_df = materialize(
            cleaned_groups.apply(
                lambda df, layout: layout.lookup(df, bounds_df)
            ).filter(is_in_range)
        )
        self.table.replace(
            select_columns(read_affected_ranges(self.table).filter(is_in_range), *HOUR),
            updated_df,
        )

        complete_df = derive(updated_df.filter("is_intact"), rental_date=date_of("ts"))
        daily_bounds_df = aggregate(
            complete_df, SERIES_DATE, first_intact="min(ts)", last_intact="max(ts)"
        )
        self.dates.replace(
            keys_df, keys_df.join(daily_bounds_df, list(SERIES_DATE), "left")
        )
