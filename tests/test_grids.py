"""Tests for hyperparameter search grids."""

import math

import pytest

from hourcast.frames import create_local_df
from hourcast.models.grids import (
    BOOSTING,
    FOREST,
    LASSO,
    THOROUGH_GRIDS,
    Grid,
    GridError,
    check_families,
    read_grids,
)
from hourcast.schema import GUEST, TABLE_SCHEMAS

GRID = Grid(GUEST, BOOSTING, {"max_depth": [4, 3, 4], "subsample": [0.9, 0.5, 0.7]})


def make_grids_df(spark, *rows):
    schema = TABLE_SCHEMAS["search_grids"]
    return create_local_df(spark, (dict(zip(schema, row)) for row in rows), schema)


def test_default_uses_first_value_of_each_parameter():
    assert GRID.default().describe() == "max_depth=4, subsample=0.9"


def test_draws_are_distinct_deterministic_and_capped_at_grid_size():
    assert GRID.draw(2) == GRID.draw(2) and len(set(GRID.draw(2))) == 2
    assert len(GRID.draw(100)) == len(set(GRID.draw(100))) == 6


def test_cover_starts_with_default_and_includes_every_value():
    candidates = GRID.cover()
    assert len(candidates) == 3 and candidates[0] == GRID.default()
    assert {setting for candidate in candidates for setting in candidate.settings} == {
        (name, value) for name, values in GRID.values.items() for value in values
    }


def test_thorough_grids_have_expected_sizes():
    sizes = {(grid.family, len(grid.draw(1000))) for grid in THOROUGH_GRIDS}
    assert sizes == {(LASSO, 3), (FOREST, 8), (BOOSTING, 64)}


def test_read_grids_ignores_unknown_names_and_duplicate_rows(spark):
    valid_row = ("guest_users", LASSO, "alpha", [0.1])
    unknown_rows = [
        ("staff", *valid_row[1:]),
        ("guest_users", "svr", "alpha", []),
        ("guest_users", LASSO, "tol", [500.0]),
    ]
    assert read_grids(make_grids_df(spark, valid_row, valid_row, *unknown_rows)) == [
        Grid(GUEST, LASSO, {"alpha": [0.1]})
    ]


@pytest.mark.parametrize("values", [[], [None], [math.nan], [0.0], [2.5], [5.0, 31.0]])
def test_invalid_values_raise_error_naming_the_parameter(spark, values):
    with pytest.raises(GridError, match="guest_users, rfr: max_depth"):
        read_grids(make_grids_df(spark, ("guest_users", FOREST, "max_depth", values)))


def test_read_grids_rejects_conflicting_rows(spark):
    with pytest.raises(GridError, match="two lists"):
        read_grids(
            make_grids_df(
                spark,
                ("guest_users", LASSO, "alpha", [0.1]),
                ("guest_users", LASSO, "alpha", [0.2]),
            )
        )


@pytest.mark.parametrize("families", [[], ["svr"]])
def test_check_families_rejects_empty_or_unknown_selection(families):
    with pytest.raises(GridError):
        check_families(families)
