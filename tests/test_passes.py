"""Tests for the data transfer and task overhead of each training pass over binned rows."""

from unittest.mock import patch

import pytest

from hourcast.frames import derive
from hourcast.models import binned
from hourcast.models.forecasters import fit_binned
from hourcast.models.grids import BOOSTING, Candidate
from hourcast.schema import GUEST, USER_TYPES

N_ROWS = 40_000
FEATURE_NAMES = ["temperature", "hr_1"]


@pytest.fixture(scope="module")
def rows(spark, tmp_path_factory):
    hourly_df = derive(
        spark.range(N_ROWS, numPartitions=4),
        **dict.fromkeys(["city_id", "station_id", "fold", "weekday", "month"], "1"),
        **{user.label: "double(id % 7)" for user in USER_TYPES},
        pos="id",
        hr="int(id % 24)",
        weather="'CLEAR'",
        daypart="'morn'",
        scaled_temperature="double(id % 7)",
    )
    return binned.BinnedRows.write(
        hourly_df,
        N_ROWS,
        FEATURE_NAMES,
        str(tmp_path_factory.mktemp("binned") / "blocks"),
    )


def test_bins_are_compressed_losslessly(rows):
    blocks = rows.blocks.toArrow().to_struct_array()
    assert (
        sum(len(column) for block in blocks for column in block["bins"].as_py())
        < N_ROWS / 10
    )
    temperatures = [
        value
        for block in blocks
        for value in binned.unpack_bins(block, rows.binning.widths)[0].tolist()
    ]
    assert sorted(temperatures) == sorted(row_id % 7 for row_id in range(N_ROWS))


def test_small_blocks_are_coalesced_into_one_partition(rows):
    stump = Candidate(GUEST, BOOSTING, (("n_estimators", 1), ("max_depth", 1)))
    with patch.object(
        binned.BinnedRows, "total", autospec=True, side_effect=binned.BinnedRows.total
    ) as total_spy:
        (fitted,) = fit_binned([stump], rows, N_ROWS, FEATURE_NAMES)
    assert fitted.model.totalNumNodes == 3
    assert (
        total_spy.call_args.args[0].blocks.rdd.getNumPartitions()
        == 1
        < rows.blocks.count()
    )
