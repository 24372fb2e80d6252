"""Split series chronologically into training and test sets, and training sets into cross-validation folds."""

from pyspark.sql import DataFrame

from hourcast.frames import aggregate, derive, explode_cases, select_columns
from hourcast.operators.cleaning import deduplicate_reports
from hourcast.operators.layout import Layout
from hourcast.schema import DAY_REPORT_ORDER, SEASONAL_PERIOD, REPORT_ORDER

TRAIN_FRACTION = 0.8
BACKTEST_FOLDS = 3

IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"
IS_PAST_WARMUP = f"pos > {SEASONAL_PERIOD}"


def split_reports(
    reports: DataFrame, layout: Layout, train_share: float = TRAIN_FRACTION
) -> DataFrame:
    """Assign each series' raw reports to the 'train' or 'test' ``split``, before any cleaning.

    The test split starts one seasonal period before the cutoff, so its lags are available at the cutoff.
    Duplicates stay collapsed: each row represents ``copies`` reports, starting at position ``first_pos``.
    """
    df = deduplicate_reports(reports, [*layout.keys, "day"])
    df = layout.look_back(
        df, DAY_REPORT_ORDER, sums={"before": "copies"}, totals={"n": "copies"}
    )
    df = derive(df, cut=f"bigint(rint({train_share}D * n))")
    split_ranges = [
        {"split": "'train'", "start": "before", "stop": "least(before + copies, cut)"},
        {
            "split": "'test'",
            "start": f"greatest(before, cut - {SEASONAL_PERIOD})",
            "stop": "before + copies",
        },
    ]
    df = explode_cases(df, [*layout.keys, *DAY_REPORT_ORDER], split_ranges).filter(
        "start < stop"
    )
    return select_columns(
        df,
        *layout.keys,
        "split",
        *DAY_REPORT_ORDER,
        first_pos="start + 1",
        copies="stop - start",
    )


def list_split_rows(split: DataFrame, layout: Layout) -> DataFrame:
    """Expand the output of :func:`split_reports` to one row per raw report and split, with its ``raw_pos``."""
    expanded = layout.repeat(split, "raw_pos", "first_pos", "first_pos + copies - 1")
    return select_columns(expanded, *layout.keys, "split", "raw_pos", *REPORT_ORDER)


def assign_folds(
    df: DataFrame, n_folds: int, pos: str = "pos", n: str = "n_rows"
) -> DataFrame:
    """Assign each row to an expanding-window fold, given its position ``pos`` in a series of ``n`` rows.

    The series ends in ``n_folds`` validation blocks of ``n div (n_folds + 1)`` rows. ``fold`` is the row's
    block number, or 0 before the first block, and ``fold_pos`` is its position within the block.
    Fold k trains on the rows with ``fold < k``, so rows do not need to be duplicated per fold.
    """
    df = derive(df, fold_rows=f"({n}) div {n_folds + 1}")
    df = derive(df, offset=f"({pos}) - 1 - (({n}) - {n_folds} * fold_rows)")
    return select_columns(
        df,
        "* EXCEPT (offset, fold_rows)",
        fold="int(IF(offset < 0, 0, offset div fold_rows + 1))",
        fold_pos="IF(offset < 0, NULL, offset % fold_rows + 1)",
    )


def build_training_folds(
    df: DataFrame, layout: Layout, n_folds: int = BACKTEST_FOLDS
) -> DataFrame:
    """Return the cleaned training rows with their fold assignments."""
    return assign_folds(layout.attach(df.filter(IS_TRAIN), n_rows="count(*)"), n_folds)


def compute_fold_bounds(fold_assignments: DataFrame, layout: Layout) -> DataFrame:
    """Compute each fold's validation range and its number of training and scored rows."""
    return aggregate(
        fold_assignments.filter("fold > 0"),
        [*layout.keys, "fold"],
        val_first_pos="min(pos)",
        val_last_pos="max(pos)",
        val_first_ts="min(ts)",
        val_last_ts="max(ts)",
        n_fit=f"greatest(min(pos) - 1 - {SEASONAL_PERIOD}, 0)",
        n_scored=f"count_if(fold_pos > {SEASONAL_PERIOD})",
    )
