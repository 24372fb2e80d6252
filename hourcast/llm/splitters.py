"""Find exact weighted splitters for a sort order by iterative histogram refinement (Kale and Krishnan 1993).

Keys are strings, and their prefixes are the candidate boundaries. Each pass sums the weight between adjacent
candidates across all partitions. The next pass uses longer prefixes, but only in cells containing a target
that is not within tolerance of either boundary. The input is never sorted or sampled, and no weight is estimated.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, concat, lit, lpad
from pyspark.sql.types import IntegralType, StringType

from hourcast.frames import aggregate, derive, create_local_df
from hourcast.sources.scratch import materialize

# Candidate boundaries per pass: a fixed number per unresolved target, clamped, with at least 16 per refined cell.
_PROBES_PER_GOAL = 256
_MIN_PROBES = 1 << 12
_MAX_PROBES = 1 << 18
_CELL_AGGREGATES = {
    "low": "min(key)",
    "high": "max(key)",
    "weight": "sum(weight)",
    "rows": "count(*)",
}


class SplitTarget(NamedTuple):
    """The target cumulative weight below a splitter, plus or minus ``tolerance``."""

    weight: float
    tolerance: float


class Splitter(NamedTuple):
    """A boundary key, with the exact total weight and count of rows that have a smaller key."""

    key: str
    weight_below: int
    rows_below: int


class Cell(NamedTuple):
    """A histogram bin between two adjacent candidate boundaries, with maximum key ``high``."""

    lower: Splitter
    upper: Splitter
    high: str

    @classmethod
    def after(
        cls, before: Splitter, low: str, high: str, weight: int, rows: int
    ) -> "Cell":
        upper = Splitter(
            high + "!", before.weight_below + weight, before.rows_below + rows
        )
        return cls(before._replace(key=low), upper, high)


def sort_key(rows: DataFrame, order_by: Sequence[Column]) -> Column:
    """Encode integer and string columns as an order-preserving ASCII key (ascending, nulls first)."""
    parts = []
    for column, field in zip(order_by, rows.select(*order_by).schema):
        if isinstance(field.dataType, IntegralType):
            encoded = lpad(F.hex(column.cast("bigint").bitwiseXOR(-(2**63))), 16, "0")
        elif isinstance(field.dataType, StringType):
            encoded = concat(F.hex(column), lit("."))
        else:
            raise TypeError(
                f"Sort by integers or strings; {field.name} is {field.dataType.simpleString()}"
            )
        parts.append(coalesce(encoded, lit("-")))
    return concat(*parts)


class KeyHistogram:
    """A weighted histogram of sort keys. Keys and weights are materialized once to avoid rescanning the source."""

    def __init__(self, rows: DataFrame, key: Column, weight: Column):
        self._keys = materialize(
            rows.select(key.alias("key"), weight.cast("bigint").alias("weight"))
        )
        low, high, total_weight, self.rows = aggregate(
            self._keys, [], **_CELL_AGGREGATES
        ).first()
        self.weight = total_weight or 0
        self._everything = Cell.after(
            Splitter("", 0, 0), low or "", high or "", self.weight, self.rows
        )

    def _refine(
        self, cells: set[Cell], prefix_len: int, next_prefix_len: int
    ) -> list[Cell]:
        """Split each cell, defined by a key prefix of length ``prefix_len``, by prefixes of length ``next_prefix_len``."""
        boundaries = {cell.high[:prefix_len]: cell.lower for cell in cells}
        prefixes = create_local_df(
            self._keys.sparkSession,
            [{"cell": prefix} for prefix in boundaries],
            {"cell": "string"},
        )
        prefixed = derive(
            self._keys,
            cell=f"left(key, {prefix_len})",
            probe=f"left(key, {next_prefix_len})",
        )
        cell_stats = aggregate(
            prefixed.join(broadcast(prefixes), "cell", "left_semi"),
            ["probe"],
            **_CELL_AGGREGATES,
        ).drop("probe")
        refined_cells = []
        for stats in cell_stats.toArrow().sort_by("low").to_pylist():
            refined_cells.append(
                Cell.after(boundaries[stats["low"][:prefix_len]], **stats)
            )
            boundaries[stats["low"][:prefix_len]] = refined_cells[-1].upper
        return refined_cells

    def splitters(self, targets: Sequence[SplitTarget]) -> list[Splitter]:
        """Return a splitter per target: within tolerance, or else adjacent to the single key whose rows span it."""
        resolved: dict[SplitTarget, Splitter] = {}
        cells, prefix_len = [self._everything], 0
        while True:
            lower_bounds = [cell.lower.weight_below for cell in cells]
            unresolved = {}
            for target in set(targets) - set(resolved):
                cell = cells[bisect_right(lower_bounds, target.weight) - 1]
                nearest = min(
                    cell.lower,
                    cell.upper,
                    key=lambda boundary: abs(boundary.weight_below - target.weight),
                )
                if (
                    abs(nearest.weight_below - target.weight) <= target.tolerance
                    or cell.lower.key == cell.high
                ):
                    resolved[target] = nearest
                else:
                    unresolved[target] = cell
            if not unresolved:
                return [resolved[target] for target in targets]
            cells_to_refine = set(unresolved.values())
            num_probes = min(
                max(_PROBES_PER_GOAL * len(unresolved), _MIN_PROBES), _MAX_PROBES
            )
            common_prefix_len = min(
                len(commonprefix([cell.lower.key, cell.high]))
                for cell in cells_to_refine
            )
            next_prefix_len = common_prefix_len + max(
                int(math.log2(num_probes / len(cells_to_refine))) // 4, 1
            )
            cells, prefix_len = (
                self._refine(cells_to_refine, prefix_len, next_prefix_len),
                next_prefix_len,
            )
