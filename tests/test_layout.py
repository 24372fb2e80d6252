"""Tests that both layouts match a pure Python reference and that oversized groups are split into blocks."""

import random

import pytest

from hourcast.frames import aggregate, create_local_df
from hourcast.operators import layout as layouts
from hourcast.operators.layout import BlockedLayout, Groups, SingleTaskLayout
from hourcast.settings import MAX_GROUP_ROWS
from tests.support import assert_same_rows, column, setting

GROUP_SIZES = {"hot": 300, "warm": 90, "cold": 12, "lone": 1}
SCHEMA = {"key": "string", "week": "int", "pos": "bigint", "value": "bigint"}

_rng = random.Random(3)
ROWS = [
    {
        "key": key,
        "week": pos // 7,
        "pos": pos,
        "value": _rng.randrange(100) if _rng.random() < 0.1 else None,
    }
    for key, size in GROUP_SIZES.items()
    for pos in range(1, size + 1)
]


@pytest.fixture
def rows(spark):
    return create_local_df(spark, random.Random(4).sample(ROWS, len(ROWS)), SCHEMA)


@pytest.fixture(params=["whole", "blocked", "sliced"])
def layout(request, rows):
    blocked = BlockedLayout(("key",), largest=300, block_rows=7)
    return {
        "whole": SingleTaskLayout(("key",)),
        "blocked": blocked,
        "sliced": blocked.slice(rows, "week")[1],
    }[request.param]


def preceding_values(row: dict) -> list:
    return [
        other["value"]
        for other in ROWS
        if other["key"] == row["key"] and other["pos"] < row["pos"]
    ]


@pytest.mark.parametrize("order", [["pos"], ["week", "pos"]])
def test_look_back_forward_fills_across_all_null_blocks(rows, layout, order):
    preceding_non_null = [
        [value for value in preceding_values(row) if value is not None] for row in ROWS
    ]
    expected = [
        {
            **row,
            "seen": values[-1] if values else None,
            "sum": sum(values),
            "n": GROUP_SIZES[row["key"]],
        }
        for row, values in zip(ROWS, preceding_non_null)
    ]
    actual = layout.look_back(
        rows, order, latest={"seen": "value"}, sums={"sum": "value"}, totals={"n": "1"}
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("offset", [1, 7, 24])
def test_lag_can_span_multiple_blocks(rows, layout, offset):
    expected = [
        {**row, "earlier": row["pos"] - offset if row["pos"] > offset else None}
        for row in ROWS
    ]
    assert_same_rows(layout.lag(rows, offset, earlier="pos"), expected)


def test_attach_adds_group_aggregate_to_every_row(rows, layout):
    assert_same_rows(
        layout.attach(rows, n="count(*)"),
        [{**row, "n": GROUP_SIZES[row["key"]]} for row in ROWS],
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, 100], ids=["salted", "broadcast"])
def test_lookup_keeps_unmatched_rows(
    spark, rows, layout, max_broadcast_rows, monkeypatch
):
    monkeypatch.setattr(layouts, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    lookup_rows = [{"key": "hot", "mark": 1}, {"key": "other", "mark": 2}]
    lookup_df = create_local_df(spark, lookup_rows, {"key": "string", "mark": "int"})
    assert_same_rows(
        layout.lookup(rows, lookup_df),
        [{**row, "mark": 1 if row["key"] == "hot" else None} for row in ROWS],
    )


def test_repeat_emits_one_row_per_range_value(rows, layout):
    expected = [
        {**row, "copy": index} for row in ROWS for index in range(row["pos"] % 20 + 1)
    ]
    assert_same_rows(layout.repeat(rows, "copy", "0L", "pos % 20"), expected)


def test_only_oversized_groups_are_split_and_blocks_respect_row_limit(spark, rows):
    with setting(spark, MAX_GROUP_ROWS, 80):
        (regular_df, single_task_layout), (oversized_df, blocked_layout) = Groups.of(
            rows, ["key"]
        ).parts
    assert isinstance(single_task_layout, SingleTaskLayout) and set(
        column(regular_df, "key")
    ) == {"cold", "lone"}
    assert blocked_layout.largest == 300 and set(column(oversized_df, "key")) == {
        "hot",
        "warm",
    }
    assert (
        max(
            column(
                aggregate(
                    blocked_layout.blocks(oversized_df, 24),
                    ["key", "block"],
                    n="count(*)",
                ),
                "n",
            )
        )
        <= 80
    )


def test_all_groups_use_blocked_layout_when_oversized_keys_exceed_broadcast_limit(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(layouts, "MAX_BROADCAST_ROWS", 1)
    with setting(spark, MAX_GROUP_ROWS, 80):
        ((df, layout),) = Groups.of(rows, ["key"]).parts
    assert isinstance(layout, BlockedLayout)
    assert_same_rows(df, ROWS)
