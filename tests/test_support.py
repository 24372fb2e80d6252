"""Tests for ``assert_same_rows``, the row comparison helper used by the other tests."""

import math

import pytest

from tests.support import assert_same_rows

ROWS = [
    {"key": 1, "value": 0.5},
    {"key": 1, "value": 0.5},
    {"key": None, "value": None},
]


def test_ignores_row_order_and_floating_point_noise():
    assert_same_rows(ROWS, [ROWS[2], {"key": 1, "value": 0.5 + 1e-12}, ROWS[0]])


@pytest.mark.parametrize(
    "first",
    [
        [],
        [ROWS[2]],
        *(
            [{**ROWS[0], **change}]
            for change in ({"key": 2}, {"value": 0.5001}, {"value": math.nan})
        ),
    ],
)
def test_detects_missing_or_changed_rows(first):
    with pytest.raises(AssertionError):
        assert_same_rows([*first, *ROWS[1:]], ROWS)
