"""Partitioning strategies for order-dependent operations on groups of any size.

Filling, numbering, lagging and ranking all need a group's rows in order. A window function does this with
a single shuffle, but processes the entire group in one task. :class:`Groups` therefore computes group
sizes first and passes an operator up to two sets of rows, each with a :class:`Layout`:

* :class:`SingleTaskLayout` for groups that fit in one task. They are shuffled once, and every later
  window, aggregation and join on their keys reuses that partitioning.
* :class:`BlockedLayout` for oversized groups. They are split into blocks, and only per-block aggregates
  or a few overlapping rows are exchanged between blocks. :class:`Sliced` is a cheaper variant for groups
  that an existing column, such as the date, already splits into small enough blocks.

An operator is written once against the layout interface and returns the same rows with either layout::

    series = Groups.of(readings, ["sensor"])
    filled = series.apply(lambda rows, layout: layout.look_back(rows, ["ts"], latest={"known": "value"}))
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc

from hourcast.frames import (
    aggregate,
    computed,
    repartition_for_compute,
    derive,
    create_local_df,
    select_columns,
    union_all,
)
from hourcast.settings import max_group_rows, task_rows
from hourcast.sources.scratch import materialize

Expressions = Mapping[str, str]

# Row limit for any table that a layout broadcasts. Every use has a fallback for larger tables.
MAX_BROADCAST_ROWS = 10_000

# Each batch (portion) should give every core a few tasks. Batches rescan the input, so their number is capped
# and their size grows instead.
_PORTION_TASKS_PER_CORE = 3
_MAX_PORTIONS = 6

_BLOCKS_PER_TASK = 8
_NONE: Expressions = MappingProxyType({})


def window(keys: Sequence[str], order_by: Sequence[str] = ()) -> str:
    """Build a SQL window specification, without the enclosing parentheses."""
    return f"PARTITION BY {', '.join(keys)}" + (
        f" ORDER BY {', '.join(order_by)}" if order_by else ""
    )


def _with_running_aggregates(
    rows: DataFrame,
    window_spec: str,
    latest: Expressions,
    sums: Expressions,
    totals: Expressions,
) -> DataFrame:
    over_preceding = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    over_partition = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    return derive(
        rows,
        **{
            name: f"last({expr}, true) {over_preceding}"
            for name, expr in latest.items()
        },
        **{
            name: f"coalesce(sum({expr}) {over_preceding}, 0)"
            for name, expr in sums.items()
        },
        **{name: f"sum({expr}) {over_partition}" for name, expr in totals.items()},
    )


def _explode_range(rows: DataFrame, name: str, first: str, last: str) -> DataFrame:
    return select_columns(rows, "*", **{name: f"explode(sequence({first}, {last}))"})


@dataclass(frozen=True)
class Layout(ABC):
    """Strategy for partitioning the groups defined by ``keys`` across tasks."""

    keys: tuple[str, ...]

    def by(self, *names: str) -> "Layout":
        """Return the layout for the subgroups defined by additional key columns."""
        return replace(self, keys=(*self.keys, *names))

    @property
    @abstractmethod
    def max_blocks(self) -> int:
        """Maximum number of blocks that :meth:`blocks` creates per group."""

    @abstractmethod
    def look_back(
        self,
        rows: DataFrame,
        order_by: Sequence[str],
        latest: Expressions = _NONE,
        sums: Expressions = _NONE,
        totals: Expressions = _NONE,
    ) -> DataFrame:
        """Add the ``latest`` non-null values and running ``sums`` over the preceding rows of the group.

        ``totals`` are sums over the entire group, computed at no extra cost.
        """

    @abstractmethod
    def attach(self, rows: DataFrame, /, **aggregates: str) -> DataFrame:
        """Add group-level aggregates to every row. Each expression must be a single function call."""

    @abstractmethod
    def lookup(self, rows: DataFrame, table: DataFrame) -> DataFrame:
        """Left-join a table that has at most one row per group."""

    @abstractmethod
    def repeat(self, rows: DataFrame, name: str, first: str, last: str) -> DataFrame:
        """Explode each row over the integers from ``first`` to ``last`` inclusive, stored in column ``name``."""

    @abstractmethod
    def blocks(self, rows: DataFrame, lookback_rows: int) -> DataFrame:
        """Assign a ``block`` number to each range of consecutive ``pos`` values.

        Every block also gets copies of the ``lookback_rows`` preceding rows, flagged as ``is_overlap``.
        """

    @abstractmethod
    def trailing(
        self, rows: DataFrame, lookback_rows: int, columns: Callable[[str], Expressions]
    ) -> DataFrame:
        """Add window expressions that read at most ``lookback_rows`` preceding rows in ``pos`` order.

        ``columns`` builds the expressions from the SQL window specification.
        """

    def lag(self, rows: DataFrame, offset: int, /, **columns: str) -> DataFrame:
        """Add columns lagged by ``offset`` rows."""
        return self.trailing(
            rows,
            offset,
            lambda window_spec: {
                name: f"lag({expr}, {offset}) OVER ({window_spec})"
                for name, expr in columns.items()
            },
        )


@dataclass(frozen=True)
class SingleTaskLayout(Layout):
    """Layout for groups that each fit in a single task."""

    @property
    def max_blocks(self):
        return 1

    def look_back(self, rows, order_by, latest=_NONE, sums=_NONE, totals=_NONE):
        return _with_running_aggregates(
            rows, window(self.keys, order_by), latest, sums, totals
        )

    def attach(self, rows, /, **aggregates):
        return derive(
            rows,
            **{
                name: f"{expr} OVER ({window(self.keys)})"
                for name, expr in aggregates.items()
            },
        )

    def lookup(self, rows, table):
        return rows.join(table, list(self.keys), "left")

    def repeat(self, rows, name, first, last):
        return _explode_range(rows, name, first, last)

    def blocks(self, rows, lookback_rows):
        return derive(rows, block="0L", is_overlap="false")

    def trailing(self, rows, lookback_rows, columns):
        return derive(rows, **columns(window(self.keys, ["pos"])))


@dataclass(frozen=True)
class BlockedLayout(Layout):
    """Layout for oversized groups of up to ``largest`` rows, split into blocks of ``block_rows`` rows.

    ``listed`` holds the group keys if there are few enough to broadcast.
    """

    largest: int
    block_rows: int
    listed: DataFrame | None = field(default=None, compare=False)

    @property
    def max_blocks(self):
        return self.largest // self.block_rows + 1

    def _cut_in_order(
        self, rows: DataFrame, order_by: Sequence[str]
    ) -> tuple[DataFrame, str]:
        """Return the rows with a ``_serial`` that increases within each block, and the block column's name.

        The range-sorted rows are written to the shared checkpoint directory, so every consumer sees the
        same blocks even if executors are lost between reads.
        """
        sorted_rows = rows.repartitionByRange(
            *self.keys, *order_by
        ).sortWithinPartitions(*self.keys, *order_by)
        numbered_rows = materialize(
            derive(sorted_rows, _serial="monotonically_increasing_id()")
        )
        return derive(numbered_rows, _block=f"_serial div {self.block_rows}"), "_block"

    def _join_blocks(
        self, rows: DataFrame, running_aggs: DataFrame, cell: list[str]
    ) -> DataFrame:
        return rows.join(running_aggs, cell, "left")

    def look_back(self, rows, order_by, latest=_NONE, sums=_NONE, totals=_NONE):
        numbered_rows, block_col = self._cut_in_order(rows, order_by)
        block_keys = [*self.keys, block_col]
        block_aggs = aggregate(
            numbered_rows,
            block_keys,
            **{
                f"_{name}": f"max_by({expr}, nvl2({expr}, _serial, NULL))"
                for name, expr in latest.items()
            },
            **{f"_{name}": f"sum({expr})" for name, expr in {**sums, **totals}.items()},
        )
        temp_columns = (
            {f"_{name}": f"_{name}" for name in columns}
            for columns in (latest, sums, totals)
        )
        running_aggs = _with_running_aggregates(
            block_aggs, window(self.keys, [block_col]), *temp_columns
        )
        block_window = window(
            block_keys, [name for name in order_by if name != block_col]
        )
        return select_columns(
            self._join_blocks(
                _with_running_aggregates(
                    numbered_rows, block_window, latest, sums, _NONE
                ),
                running_aggs,
                block_keys,
            ),
            *rows.columns,
            **{name: f"coalesce({name}, _{name})" for name in latest},
            **{name: f"{name} + coalesce(_{name}, 0)" for name in sums},
            **{name: f"_{name}" for name in totals},
        )

    def attach(self, rows, /, **aggregates):
        rows = materialize(rows)
        return self.lookup(rows, aggregate(rows, self.keys, **aggregates))

    def lookup(self, rows, table):
        keys = list(self.keys)
        table = materialize(self.own(table))
        if table.count() <= MAX_BROADCAST_ROWS:
            return rows.join(broadcast(table), keys, "left")
        salted_rows = derive(
            materialize(rows),
            _salt=f"pmod(xxhash64({', '.join(rows.columns)}), {self.max_blocks})",
        )
        replicated_table = (
            select_columns(salted_rows, *keys, "_salt").distinct().join(table, keys)
        )
        return salted_rows.join(replicated_table, [*keys, "_salt"], "left").drop(
            "_salt"
        )

    def repeat(self, rows, name, first, last):
        chunks = select_columns(
            rows, "*", _start=f"explode(sequence({first}, {last}, {self.block_rows}))"
        )
        chunks = repartition_for_compute(chunks, chunks.columns)
        return _explode_range(
            chunks, name, "_start", f"least(_start + {self.block_rows - 1}, {last})"
        ).drop("_start")

    def blocks(self, rows, lookback_rows):
        source_block = f"(pos - 1) div {self.block_rows}"
        rows = _explode_range(
            rows,
            "block",
            source_block,
            f"(pos - 1 + {lookback_rows}) div {self.block_rows}",
        )
        return derive(
            repartition_for_compute(rows, [*self.keys, "block"]),
            is_overlap=f"block > {source_block}",
        )

    def trailing(self, rows, lookback_rows, columns):
        rows = derive(
            self.blocks(rows, lookback_rows),
            **columns(window([*self.keys, "block"], ["pos"])),
        )
        return rows.filter("NOT is_overlap").drop("block", "is_overlap")

    def own(self, table: DataFrame) -> DataFrame:
        """Filter a keyed table to this layout's groups, or return it unchanged if their keys are unknown."""
        return (
            table
            if self.listed is None
            else table.join(self.listed, self.listed.columns, "left_semi")
        )

    def slice(self, rows: DataFrame, column: str) -> tuple[DataFrame, "Sliced"]:
        """Repartition by the group keys and ``column``. Each resulting slice must fit in one task."""
        slice_keys = (*self.keys, column)
        return repartition_for_compute(rows, slice_keys), Sliced(
            self.keys,
            self.largest,
            self.block_rows,
            self.listed,
            shuffled_by=slice_keys,
        )


@dataclass(frozen=True, kw_only=True)
class Sliced(BlockedLayout):
    """Layout for oversized groups whose slices by ``column`` each fit in one task, even after :meth:`repeat`.

    When the sort order starts with that column, the slices act as blocks. No range sort is needed,
    and consecutive steps reuse a single shuffle by slice.
    """

    shuffled_by: tuple[str, ...]

    @property
    def column(self) -> str:
        return self.shuffled_by[-1]

    def by(self, *names):
        return (
            SingleTaskLayout((*self.keys, *names))
            if self.column in names
            else super().by(*names)
        )

    def _cut_in_order(self, rows, order_by):
        if order_by[0] != self.column:
            return super()._cut_in_order(rows, order_by)
        return (
            derive(
                rows,
                _serial=f"row_number() OVER ({window([*self.keys, self.column], order_by[1:])})",
            ),
            self.column,
        )

    def _join_blocks(self, rows, running_aggs, cell):
        # An extra equi-join key would trigger another shuffle, so subgroup keys are matched with a range filter instead.
        conditions = (
            (
                f"{key} = _{key}"
                if key in self.shuffled_by
                else f"{key} BETWEEN _{key} AND _{key}"
            )
            for key in cell
        )
        renamed_aggs = running_aggs.withColumnsRenamed({key: f"_{key}" for key in cell})
        return rows.join(renamed_aggs, F.expr(" AND ".join(conditions)), "left")

    def repeat(self, rows, name, first, last):
        return _explode_range(rows, name, first, last)


def repartition_by_group(
    rows: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition by the group keys, scaling the number of partitions with the row count.

    Every sort and aggregation that reuses the shuffle buffers another copy of the task's rows. Spark sizes
    partitions by compressed bytes only, and never exceeds the session's shuffle partition count on its own.
    """
    spark = rows.sparkSession
    num_tasks = math.ceil(n_rows / task_rows(spark))
    num_cores = spark.sparkContext.defaultParallelism
    if num_tasks <= min(num_cores, int(spark.conf.get("spark.sql.shuffle.partitions"))):
        return rows.repartition(*keys)
    return rows.repartition(math.ceil(num_tasks / num_cores) * num_cores, *keys)


@dataclass(frozen=True)
class Groups:
    """Grouped rows, split into parts by the layout their groups require. ``n_rows`` is the measured row count.

    Until an operator is applied, ``unshuffled`` may hold the pre-shuffle rows of the single-task groups.
    """

    parts: tuple[tuple[DataFrame, Layout], ...]
    n_rows: int = 0
    unshuffled: DataFrame | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        sizes: DataFrame | None = None,
        shuffle_by: Sequence[str] = (),
    ) -> "Groups":
        """Compute group sizes in one pre-aggregated pass and assign layouts. Keys must not be null.

        ``sizes`` optionally provides an upper bound on each group's eventual row count, in ``group_rows``.
        ``shuffle_by`` optionally names a subset of the keys, to co-locate single-task groups that share those values.
        """
        spark, keys = rows.sparkSession, tuple(keys)
        max_rows = max_group_rows(spark)
        if sizes is None:
            sizes = aggregate(rows, keys, group_rows="count(*)")
        # Null out the keys of groups that fit in one task, so they aggregate into a single row.
        sizes = derive(
            sizes.filter("group_rows IS NOT NULL"), _fits=f"group_rows <= {max_rows}"
        )
        sizes = derive(sizes, **{key: f"IF(_fits, NULL, {key})" for key in keys})
        sizes = aggregate(sizes, ["_fits", *keys], group_rows="sum(group_rows)")
        collected_sizes = (
            sizes.orderBy(desc("_fits"), desc("group_rows"))
            .limit(MAX_BROADCAST_ROWS + 2)
            .collect()
        )
        oversized_groups = [row for row in collected_sizes if not row["_fits"]]
        single_task_layout = SingleTaskLayout(keys)
        single_task_row_count = sum(
            row.group_rows for row in collected_sizes if row["_fits"]
        )
        n_rows = sum(row.group_rows for row in collected_sizes)
        if not oversized_groups:
            return cls(
                (
                    (
                        repartition_by_group(
                            rows, shuffle_by or keys, single_task_row_count
                        ),
                        single_task_layout,
                    ),
                ),
                n_rows,
                rows,
            )

        blocked_layout = BlockedLayout(
            keys, oversized_groups[0].group_rows, max(max_rows // _BLOCKS_PER_TASK, 1)
        )
        if len(oversized_groups) > MAX_BROADCAST_ROWS:
            return cls(((rows, blocked_layout),), n_rows)

        key_schema = dict(select_columns(rows, *keys).dtypes)
        oversized_keys = broadcast(
            create_local_df(
                spark, (row.asDict() for row in oversized_groups), key_schema
            )
        )
        single_task_df, oversized_df = (
            rows.join(oversized_keys, list(keys), join_type)
            for join_type in ("left_anti", "left_semi")
        )
        repartitioned_df = repartition_by_group(
            single_task_df, shuffle_by or keys, single_task_row_count
        )
        return cls(
            (
                (repartitioned_df, single_task_layout),
                (oversized_df, replace(blocked_layout, listed=oversized_keys)),
            ),
            n_rows,
            single_task_df,
        )

    @classmethod
    def bounded(cls, rows: DataFrame, keys: Sequence[str]) -> "Groups":
        """Wrap groups that are known to be small, without computing their sizes."""
        return cls(((rows, SingleTaskLayout(tuple(keys))),))

    @property
    def spark(self) -> SparkSession:
        return self.parts[0][0].sparkSession

    def portions(self) -> Iterator[tuple[str, "Groups"]]:
        """Split the groups into batches, so sequential processing holds only one batch's shuffle data at a time.

        Every group belongs to exactly one batch, which is yielded with a SQL predicate that its keys satisfy.
        """
        target_batch_rows = (
            task_rows(self.spark)
            * self.spark.sparkContext.defaultParallelism
            * _PORTION_TASKS_PER_CORE
        )
        num_batches = min(math.ceil(self.n_rows / target_batch_rows), _MAX_PORTIONS)
        if num_batches <= 1 or self.unshuffled is None:
            yield "true", self
            return
        (_, single_task_layout), *oversized_parts = self.parts
        n_rows = math.ceil(self.n_rows / num_batches)
        for batch_index in range(num_batches):
            condition = f"pmod(xxhash64({', '.join(single_task_layout.keys)}), {num_batches}) = {batch_index}"
            rows = repartition_by_group(
                self.unshuffled.filter(condition), single_task_layout.keys, n_rows
            )
            yield condition, Groups(((rows, single_task_layout),), n_rows)
        if oversized_parts:
            yield "true", Groups(tuple(oversized_parts), self.n_rows)

    @contextmanager
    def cached(self) -> Iterator[None]:
        """Cache the rows on the executors, preserving their partitioning, and release their shuffle data on exit."""
        with ExitStack() as stack:
            for rows, _ in self.parts:
                stack.enter_context(computed(rows))
            yield

    def pipe(self, operator: Callable[..., DataFrame], *args, **kwargs) -> "Groups":
        """Run ``operator(rows, layout, ...)`` on every part, keeping the layouts for the next step."""
        parts = tuple(
            (operator(rows, layout, *args, **kwargs), layout)
            for rows, layout in self.parts
        )
        return Groups(parts, self.n_rows)

    def map(self, transform: Callable[..., DataFrame], *args, **kwargs) -> "Groups":
        """Run a layout-independent ``transform(rows, ...)`` on every part."""
        return self.pipe(lambda rows, _: transform(rows, *args, **kwargs))

    def apply(self, operator: Callable[..., DataFrame], *args, **kwargs) -> DataFrame:
        """Run a final operator on every part and return the union of the results."""
        return self.pipe(operator, *args, **kwargs).rows()

    def rows(self) -> DataFrame:
        """Return the union of all parts."""
        return union_all(rows for rows, _ in self.parts)
