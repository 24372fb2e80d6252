"""Test that exploratory analysis reuses expensive intermediate results across its output tables."""

from unittest.mock import patch

import pytest

from hourcast.plans import explore
from tests.support import make_raw_df, report


def test_cleaning_audits_reuse_cached_reports(spark, tmp_path, capsys):
    def explain_coverage_and_abort(session, write, tables):
        tables["coverage_distribution"]().explain()
        raise InterruptedError

    with patch.object(
        explore, "map_concurrently", explain_coverage_and_abort
    ), pytest.raises(InterruptedError):
        explore.explore(
            make_raw_df(spark, [report(hour) for hour in range(48)]), str(tmp_path)
        )
    assert "InMemoryTableScan" in capsys.readouterr().out
