"""Hyperparameter grids and candidate sampling."""

import math
import random
import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from numbers import Real

from pyspark.ml import Estimator
from pyspark.sql import DataFrame

from hourcast.frames import text
from hourcast.schema import GUEST, REGISTERED, USER_TYPES, UserType

SEED = 42

LASSO, FOREST, BOOSTING = FAMILIES = ("lassor", "rfr", "xgbr")

ParamValue = float | str | bool


class GridError(ValueError):
    """Raised when a hyperparameter grid or a selection of model families is invalid."""


def is_number(value: ParamValue | None) -> bool:
    """Return whether the value is a real number, excluding booleans."""
    return isinstance(value, Real) and not isinstance(value, bool)


def _format_value(value: ParamValue) -> str:
    return f"{value:.15g}" if is_number(value) else str(value)


@dataclass(frozen=True)
class ParamDomain:
    """A hyperparameter's valid range and string values (``names``), and its scale factor for a wide search."""

    low: float
    high: float = math.inf
    is_whole: bool = False
    wide_factor: float = 1.5
    names: tuple[str, ...] = ()

    def __contains__(self, value: ParamValue | None) -> bool:
        if not is_number(value):
            return value in self.names
        return (
            math.isfinite(value)
            and self.low <= value <= self.high
            and (not self.is_whole or value == int(value))
        )

    def nearest(self, value: float) -> float:
        """Round to three significant digits (or an integer if ``is_whole``) and clamp to the valid range."""
        value = round(value) if self.is_whole else float(f"{value:.3g}")
        return float(min(max(value, self.low), self.high))


_FRACTION_DOMAIN = ParamDomain(1e-6, 1)
_TREE_PARAMETERS = {
    "n_estimators": ParamDomain(1, is_whole=True),
    "max_depth": ParamDomain(1, 30, is_whole=True),
}

PARAMETERS: dict[str, dict[str, ParamDomain]] = {
    LASSO: {"alpha": ParamDomain(0, wide_factor=10)},
    FOREST: {
        **_TREE_PARAMETERS,
        "min_samples_split": ParamDomain(2, is_whole=True, wide_factor=2),
        "min_impurity_decrease": ParamDomain(0, wide_factor=10),
        "max_features": ParamDomain(1e-6, 1, names=("sqrt", "log2", "onethird", "all")),
        "bootstrap": ParamDomain(0, 1, is_whole=True, wide_factor=1),
    },
    BOOSTING: {
        **_TREE_PARAMETERS,
        "learning_rate": _FRACTION_DOMAIN,
        "subsample": _FRACTION_DOMAIN,
        "min_child_weight": ParamDomain(0, wide_factor=2),
        "gamma": ParamDomain(0, wide_factor=4),
    },
}


@dataclass(frozen=True)
class Candidate:
    """A model family and one hyperparameter combination for a single user type."""

    user: UserType
    family: str
    settings: tuple[tuple[str, ParamValue], ...] = ()
    regressor: Estimator | None = field(default=None, compare=False)

    def describe(self) -> str:
        return ", ".join(
            f"{name}={_format_value(value)}" for name, value in self.settings
        )


@dataclass(frozen=True)
class Grid:
    """A hyperparameter grid for one user type and model family. Each parameter's first value is its default.

    To define a custom family, pass a new family name and any persistable ``pyspark.ml`` ``regressor``.
    The grid then uses that regressor's parameter names.
    """

    user: UserType
    family: str
    values: Mapping[str, Sequence[ParamValue]]
    regressor: Estimator | None = field(default=None, compare=False)

    def __post_init__(self):
        if (self.family in FAMILIES) != (self.regressor is None) or not re.fullmatch(
            r"[A-Za-z][\w-]*", self.family
        ):
            raise GridError(
                f"{self.family!r} must be one of {', '.join(FAMILIES)}, or a new name with a regressor"
            )
        for name, options in self.values.items():
            if not options or not self._accepts(name, options):
                raise GridError(
                    f"Unusable grid for {self.user.name}, {self.family}: {name} = {options}"
                )

    def domain(self, name: str) -> ParamDomain | None:
        """Return the parameter's domain, or ``None`` if unknown. Only built-in families define domains."""
        return PARAMETERS.get(self.family, {}).get(name)

    def _accepts(self, name: str, options: Sequence[ParamValue]) -> bool:
        if self.regressor is not None:
            return self.regressor.hasParam(name)
        return all(option in (self.domain(name) or ()) for option in options)

    def default(self) -> Candidate:
        return self._numbered(0)

    def draw(self, n_samples: int | None, seed: int = SEED) -> list[Candidate]:
        """Sample distinct combinations without materializing the grid.

        If ``n_samples`` is ``None`` or at least the grid size, return all combinations in grid order.
        """
        indices = range(
            math.prod(len(set(options)) for options in self.values.values())
        )
        use_all = n_samples is None or n_samples >= len(indices)
        return list(
            map(
                self._numbered,
                indices if use_all else random.Random(seed).sample(indices, n_samples),
            )
        )

    def cover(self, seed: int = SEED) -> list[Candidate]:
        """Return the default candidate, then a minimal Latin hypercube sample using each non-default value once."""
        rng = random.Random(seed)
        options = {
            name: list(dict.fromkeys(self.values[name])) for name in sorted(self.values)
        }
        n_candidates = max(map(len, options.values()), default=1)
        samples = {
            name: [
                default,
                *rng.sample(
                    [*alternatives, *[default] * n_candidates][: n_candidates - 1],
                    n_candidates - 1,
                ),
            ]
            for name, (default, *alternatives) in options.items()
        }
        return [
            self._candidate({name: values[i] for name, values in samples.items()})
            for i in range(n_candidates)
        ]

    def describe(self) -> str:
        summary = ", ".join(
            f"{name}=[{', '.join(map(_format_value, self.values[name]))}]"
            for name in sorted(self.values)
        )
        return summary + describe_regressor(self.regressor)

    def _numbered(self, index: int) -> Candidate:
        settings = {}
        for name in sorted(self.values):
            options = list(dict.fromkeys(self.values[name]))
            index, option_index = divmod(index, len(options))
            settings[name] = options[option_index]
        return self._candidate(settings)

    def _candidate(self, settings: Mapping[str, ParamValue]) -> Candidate:
        normalized = tuple(
            (name, float(value) if is_number(value) else value)
            for name, value in settings.items()
        )
        return Candidate(self.user, self.family, normalized, self.regressor)


def describe_regressor(regressor: Estimator | None) -> str:
    """Describe a custom regressor's class and explicitly set params, so changes to either can be detected."""
    if regressor is None:
        return ""
    params = (
        f"{param.name}={regressor.getOrDefault(param)}"
        for param in regressor.params
        if regressor.isSet(param)
    )
    return f" on {type(regressor).__name__}({', '.join(params)})"


# Search space for quick exploration: a few shallow trees, with the same grids for both user types.
QUICK_GRIDS = [
    Grid(user, family, values)
    for user in USER_TYPES
    for family, values in {
        LASSO: {"alpha": [0.0005, 0.005]},
        FOREST: {"n_estimators": [20], "max_depth": [6, 8]},
        BOOSTING: {"n_estimators": [15], "max_depth": [4, 5], "learning_rate": [0.3]},
    }.items()
]

# Search space that favors accuracy over speed: hundreds of deep trees, with small learning rates.
THOROUGH_GRIDS = [
    Grid(GUEST, LASSO, {"alpha": [0.00005, 0.0001, 0.0005]}),
    Grid(
        GUEST,
        FOREST,
        {
            "n_estimators": [500, 600],
            "max_depth": [30],
            "min_samples_split": [4, 5],
            "min_impurity_decrease": [0.0008, 0.001],
        },
    ),
    Grid(
        GUEST,
        BOOSTING,
        {
            "n_estimators": [500, 600],
            "max_depth": [8, 9],
            "learning_rate": [0.03, 0.02],
            "subsample": [0.7, 0.8],
            "min_child_weight": [14, 15],
            "gamma": [0.7, 0.8],
        },
    ),
    Grid(REGISTERED, LASSO, {"alpha": [0.00005, 0.0001, 0.0005]}),
    Grid(
        REGISTERED,
        FOREST,
        {
            "n_estimators": [500, 600],
            "max_depth": [30],
            "min_samples_split": [5, 6],
            "min_impurity_decrease": [0.0008, 0.001],
        },
    ),
    Grid(
        REGISTERED,
        BOOSTING,
        {
            "n_estimators": [500, 600],
            "max_depth": [10, 12],
            "learning_rate": [0.01, 0.005],
            "subsample": [0.7, 0.8],
            "min_child_weight": [15, 16],
            "gamma": [0.8, 0.9],
        },
    ),
]


def family_order(family: str) -> tuple[int, str]:
    """Return a sort key that orders built-in families from fastest to slowest, then custom families by name."""
    return FAMILIES.index(family) if family in FAMILIES else len(FAMILIES), family


def check_families(
    families: Sequence[str], extra_families: Collection[str] = ()
) -> list[str]:
    """Validate that the families are built in or in ``extra_families``, and return them in canonical order."""
    known_families = sorted({*FAMILIES, *extra_families}, key=family_order)
    if not families or not set(families) <= set(known_families):
        raise GridError(
            f"Choose one or more of the families {', '.join(known_families)}, not {list(families)}"
        )
    return [family for family in known_families if family in families]


def read_grids(df: DataFrame) -> list[Grid]:
    """Parse grids from a search space table, ignoring unknown user types, families and parameters."""
    keys = [
        (user.name, family, name)
        for user in USER_TYPES
        for family in FAMILIES
        for name in PARAMETERS[family]
    ]
    keys_sql = ", ".join(text("/".join(key)) for key in keys)
    filtered_df = df.filter(
        f"concat_ws('/', user_type, model_name, param_name) IN ({keys_sql})"
    ).distinct()
    values_by_grid: dict[tuple[str, str], dict[str, list[float]]] = {}
    for row in filtered_df.limit(len(keys) + 1).collect():
        grid = values_by_grid.setdefault((row.user_type, row.model_name), {})
        if row.param_name in grid:
            raise GridError(
                f"{row.param_name} has two lists of values for {row.user_type}, {row.model_name}"
            )
        grid[row.param_name] = row.candidates
    return [
        Grid(user, family, values_by_grid[user.name, family])
        for user in USER_TYPES
        for family in FAMILIES
        if (user.name, family) in values_by_grid
    ]


def default_candidates(
    grids: Sequence[Grid], families: Sequence[str] = FAMILIES
) -> list[Candidate]:
    """Return the default candidate for each user type and selected family."""
    defaults = {(grid.user, grid.family): grid.default() for grid in grids}
    return [
        defaults.get((user, family), Candidate(user, family))
        for user in USER_TYPES
        for family in check_families(families)
    ]
