"""Processing stages of the raw history, shared as inputs by the analyses."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hourcast.operators.cleaning import clean_hours
from hourcast.operators.layout import Groups
from hourcast.operators.rollups import daily_totals
from hourcast.operators.splits import split_reports
from hourcast.operators.targets import label_sides
from hourcast.operators.validation import valid_reports, group_valid_series
from hourcast.sources.tables import read_table


@dataclass(frozen=True)
class History:
    """A raw table of hourly reports. Each stage's query plan is built lazily on first access."""

    raw: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "History":
        return cls(read_table(spark, data_dir, "rental_hours"))

    @cached_property
    def reports(self) -> DataFrame:
        """The rows with a valid date and hour."""
        return valid_reports(self.raw)

    @cached_property
    def series(self) -> Groups:
        """The valid reports, grouped by series."""
        return group_valid_series(self.raw)

    @cached_property
    def cleaned(self) -> Groups:
        """The cleaned hourly series."""
        return self.series.pipe(clean_hours)

    @cached_property
    def daily(self) -> Groups:
        """The daily totals of the cleaned series."""
        return self.cleaned.pipe(daily_totals)

    @cached_property
    def split(self) -> Groups:
        """The uncleaned reports, assigned to the train or test split."""
        return self.series.pipe(split_reports)

    @cached_property
    def labelled(self) -> Groups:
        """The train and test splits, cleaned independently, with lags and labels."""
        return self.split.pipe(label_sides)
