"""Turn labelled hours into model features that mean the same in training, testing and live use."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from hourcast.frames import (
    aggregate,
    derive,
    explode_cases,
    create_local_df,
    select_columns,
    text,
)
from hourcast.functions.calendar import daypart
from hourcast.functions.numeric import EPSILON
from hourcast.functions.values import wind_flag
from hourcast.operators.joins import lookup
from hourcast.operators.layout import Groups
from hourcast.operators.scaling import (
    PROFILE_COLUMNS,
    SCALE_SOURCE_COLUMNS,
    with_profile,
    with_scaled_inputs,
)
from hourcast.operators.splits import IS_TEST, IS_TRAIN
from hourcast.operators.targets import with_calendar

# The categorical variables in feature order, with the column that holds each.
CATEGORICAL_VARIABLES = {
    "hr": "hr",
    "weather": "weather",
    "day": "weekday",
    "month": "month",
    "daypart": "daypart",
}

# Stands between variable and level in the name of an indicator.
SEPARATOR = "_"

# Weather and weekends move demand differently through the day. The afternoon is the baseline.
_DAYPART_FACTORS = {
    "humd": "scaled_relative_humidity",
    "temp": "scaled_temperature",
    "weekend": "weekend",
}
INTERACTIONS = {
    f"daypart_{part}_{suffix}": f"IF(daypart = {text(part)}, {factor}, 0)"
    for suffix, factor in _DAYPART_FACTORS.items()
    for part in ("eve", "morn", "night", "postmid")
}

# The name of each numeric feature, with its column in the feature table.
NUMERIC_FEATURES = {
    **{name: name for name in PROFILE_COLUMNS},
    **{name: f"scaled_{name}" for name in SCALE_SOURCE_COLUMNS},
    "wind": "wind",
    **{name: name for name in INTERACTIONS},
}

# Indicators that are features. The calendar bounds some; weather is free text, so nothing bounds the others.
IS_KEPT_CALENDAR_LEVEL = "status = 'kept' AND variable != 'weather'"
IS_KEPT_WEATHER_LEVEL = "status = 'kept' AND variable = 'weather'"

# Calendar numbers have at most two digits, so padding makes text order agree with their values.
_LEVEL_ORDER = "IF(variable IN ('weather', 'daypart'), level, lpad(level, 2, '0'))"


def fit_vocabulary(hours: DataFrame) -> DataFrame:
    """The levels of each categorical variable, with their rows in either split and their ``status``.

    A variable's least training level is its 'baseline', and its other training levels are 'kept' as
    indicators. Levels that only the test side has are 'unseen'.
    """
    cells = aggregate(
        hours,
        ["hr", "weather", "weekday", "month"],
        train_rows=f"count_if({IS_TRAIN})",
        test_rows=f"count_if({IS_TEST})",
    )
    cases = (
        {"variable": text(name), "level": f"string({column})"}
        for name, column in CATEGORICAL_VARIABLES.items()
    )
    levels = explode_cases(
        derive(cells, daypart=daypart("hr")), ["train_rows", "test_rows"], cases
    )
    levels = aggregate(
        levels,
        ["variable", "level"],
        train_rows="sum(train_rows)",
        test_rows="sum(test_rows)",
    )
    # One row per variable, so five at most. It reads every column of the levels, so their shuffle is reused.
    least = f"min(struct(train_rows = 0, {_LEVEL_ORDER}, level, test_rows))"
    baselines = aggregate(levels, ["variable"], baseline=f"{least}.level")
    return select_columns(
        levels.join(baselines.hint("broadcast"), "variable"),
        "variable",
        "level",
        indicator=f"variable || {text(SEPARATOR)} || level",
        train_rows="train_rows",
        test_rows="test_rows",
        status="CASE WHEN train_rows = 0 THEN 'unseen' WHEN level = baseline THEN 'baseline' ELSE 'kept' END",
    )


def index_features(vocabulary: DataFrame) -> DataFrame:
    """Every model feature's ``name`` and ``position`` from 0: the numeric ones, then the kept indicators."""
    numeric = [
        {"name": name, "section": 0, "place": f"{place:03d}"}
        for place, name in enumerate(NUMERIC_FEATURES)
    ]
    indicators = select_columns(
        vocabulary.filter("status = 'kept'"),
        name="indicator",
        section=f"array_position(array({', '.join(map(text, CATEGORICAL_VARIABLES))}), variable)",
        place=_LEVEL_ORDER,
    )
    names = create_local_df(
        vocabulary.sparkSession, numeric, dict(indicators.dtypes)
    ).unionByName(indicators)
    ordered = Groups.of(derive(names, list="'features'"), ["list"]).apply(
        lambda rows, layout: layout.look_back(
            rows, ["section", "place"], sums={"position": "1"}
        )
    )
    return select_columns(ordered, "position", "name")


def with_wind_flag(scaled: DataFrame) -> DataFrame:
    """Add ``wind``: 1 where the wind is stronger than the series' training mean."""
    return derive(scaled, wind=wind_flag("scaled_windspeed", EPSILON))


def indicator_names_expr() -> str:
    """The expression for the indicator names of a row's five levels. Only the kept ones are features."""
    return f"array({', '.join(f'{text(variable + SEPARATOR)} || {column}' for variable, column in CATEGORICAL_VARIABLES.items())})"


def with_indicator_list(rows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``indicators``: the kept indicators that are 1 for the row, separated by '|'.

    The calendar has 48 levels, which go into the plan as constants. Weather labels are free text
    and have no such bound, so they are joined, with care for the one label that most rows have.
    """
    calendar = vocabulary.filter(IS_KEPT_CALENDAR_LEVEL).collect()
    weather = select_columns(
        vocabulary.filter(IS_KEPT_WEATHER_LEVEL),
        weather="level",
        weather_indicator="indicator",
    )

    def indicator(variable: str, column: str) -> str:
        if variable == "weather":
            return "weather_indicator"
        levels = ", ".join(
            sorted(text(row.level) for row in calendar if row.variable == variable)
        )
        return f"IF(string({column}) IN ({levels or 'NULL'}), {text(variable + SEPARATOR)} || {column}, NULL)"

    matches = ", ".join(
        indicator(variable, column)
        for variable, column in CATEGORICAL_VARIABLES.items()
    )
    return select_columns(
        lookup(rows, weather, ["weather"]),
        *rows.columns,
        indicators=f"concat_ws('|', {matches})",
    )


def with_interactions(scaled: DataFrame) -> DataFrame:
    """Add the features that follow from the scaled measures."""
    return derive(with_wind_flag(scaled), **INTERACTIONS)


@dataclass(frozen=True)
class SeriesStatistics:
    """What is learnt about each series from its training rows, ahead of the models."""

    scales: DataFrame
    profile: DataFrame

    def scale(self, series: Groups) -> DataFrame:
        """Add the calendar, the scaled measures and lags, and the profile of each hour's slot."""
        return (
            series.map(with_calendar)
            .pipe(with_scaled_inputs, self.scales)
            .apply(with_profile, self.profile)
        )

    def encode(self, series: Groups) -> DataFrame:
        """Add all model features to hours that have ``ts``, repaired weather, measures and lags."""
        return with_interactions(self.scale(series))
