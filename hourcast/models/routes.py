"""Tree traversal for binned rows. Each node's rows are a bitset, so a split processes 64 rows per operation."""

from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from hourcast.models.tree_models import Tree

# Up to this depth, a leaf's code is its bit-encoded path from the root. Deeper trees use sequential codes.
_MAX_INLINED_DEPTH = 12

# Above this many bitsets, sorting the rows by set is faster than scanning the block once per set.
_MAX_SEARCHED_SETS = 16


class RowSets:
    """Bitsets over a block's rows. Each split is evaluated on ``bins`` once and cached across nodes and trees."""

    def __init__(self, bins: Sequence[np.ndarray]):
        self.bins = bins
        self.n_rows = len(bins[0])
        self._tested = {}
        self.everything = self.pack(np.ones(self.n_rows, bool))

    def pack(self, mask: np.ndarray) -> np.ndarray:
        packed = np.packbits(mask)
        return np.concatenate([packed, np.zeros(-len(packed) % 8, np.uint8)]).view(
            np.uint64
        )

    def flags(self, bitset: np.ndarray) -> np.ndarray:
        return np.unpackbits(bitset.view(np.uint8), count=self.n_rows).view(bool)

    def going_right(self, column: int, low: int, high: int) -> np.ndarray:
        key = column, low, high
        if key not in self._tested:
            self._tested[key] = self.pack(
                self.bins[column] == low
                if high == low + 1
                else self.bins[column] >= low
            )
        return self._tested[key]

    def codes(
        self, updates: Iterable[tuple[int, np.ndarray]], max_code: int
    ) -> np.ndarray:
        """Compute each row's code: starting from 0, XOR in the mask of every bitset that contains the row."""
        bit_planes = [
            np.zeros_like(self.everything) for _ in range(max_code.bit_length())
        ]
        for xor_mask, bitset in updates:
            while xor_mask:
                bit_index = xor_mask.bit_length() - 1
                bit_planes[bit_index] ^= bitset
                xor_mask ^= 1 << bit_index
        codes = np.zeros(self.n_rows, np.min_scalar_type(max_code))
        for bitset in reversed(bit_planes):
            codes += codes
            codes += self.flags(bitset).view(np.uint8)
        return codes

    def places(self, bitsets: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return each bitset's row indices within the block. The bitsets must be disjoint."""
        if len(bitsets) <= _MAX_SEARCHED_SETS:
            return [np.flatnonzero(self.flags(bitset)) for bitset in bitsets]
        codes = self.codes(enumerate(bitsets, start=1), len(bitsets))
        idx = np.flatnonzero(codes > 0)
        idx = idx.take(codes.take(idx).argsort(kind="stable"))
        return np.split(
            idx,
            codes.take(idx).searchsorted(
                np.arange(1, len(bitsets), dtype=codes.dtype), "right"
            ),
        )


@dataclass(frozen=True)
class Route:
    """A tree's splits in depth-first order, stored as an array for fast serialization.

    Each step holds the node ID, left child ID, column, low bin and high bin.
    """

    steps: np.ndarray

    @classmethod
    def to(cls, tree: Tree, node_ids: Collection[int]) -> "Route":
        """Build a route from the splits that lead to the given nodes."""
        ancestor_paths = {
            tree[i].path >> shift
            for i in node_ids
            for shift in range(1, tree[i].depth + 1)
        }
        steps, stack = [], [0]
        while stack:
            node = tree[node_id := stack.pop()]
            if node.path in ancestor_paths:
                steps.append(
                    (
                        node_id,
                        node.left,
                        node.split.column,
                        node.split.low,
                        node.split.high,
                    )
                )
                stack += [node.left, node.left + 1]
        return cls(np.array(steps, np.int32))

    @cached_property
    def _listed(self) -> list[list[int]]:
        return self.steps.tolist()

    def members(
        self, row_sets: RowSets, root_rows: np.ndarray
    ) -> dict[int, np.ndarray]:
        """Map each terminal node of the route to the bitset of ``root_rows`` that reach it."""
        rows_by_node = {0: root_rows}
        for node_id, left_id, column, low, high in self._listed:
            node_rows = rows_by_node.pop(node_id)
            rows_by_node[left_id + 1] = right_rows = node_rows & row_sets.going_right(
                column, low, high
            )
            rows_by_node[left_id] = node_rows ^ right_rows
        return rows_by_node

    def right_turns(self, row_sets: RowSets) -> Iterator[np.ndarray]:
        """Yield the right child's row bitset for each split, keeping only one bitset per tree level in memory."""
        stack = [(0, row_sets.everything)]
        for node_id, left_id, column, low, high in self._listed:
            current_id, node_rows = stack.pop()
            while current_id != node_id:
                current_id, node_rows = stack.pop()
            right_rows = node_rows & row_sets.going_right(column, low, high)
            stack += [(left_id, node_rows ^ right_rows), (left_id + 1, right_rows)]
            yield right_rows


@dataclass(frozen=True)
class Predictor:
    """A fitted tree. A row's index into ``values`` is the XOR of the ``flips`` masks of the right branches it takes."""

    route: Route
    flips: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, tree: Tree, weight: float) -> "Predictor":
        route = Route.to(tree, range(len(tree)))
        use_path_codes = max(node.depth for node in tree) <= _MAX_INLINED_DEPTH
        codes, xor_masks = {0: 0}, []
        for step_number, (node_id, left_id, *_) in enumerate(
            route.steps.tolist(), start=1
        ):
            xor_masks.append(
                1 << tree[node_id].depth
                if use_path_codes
                else codes[node_id] ^ step_number
            )
            codes[left_id] = codes.pop(node_id)
            codes[left_id + 1] = codes[left_id] ^ xor_masks[-1]
        leaf_values = np.zeros(max(codes.values()) + 1)
        leaf_values[list(codes.values())] = [
            weight * tree[leaf_id].mean for leaf_id in codes
        ]
        return cls(route, np.array(xor_masks, np.int32), leaf_values)

    def predict(self, row_sets: RowSets, row_indices: np.ndarray) -> np.ndarray:
        """Return the weighted predictions for the given row indices within a block."""
        codes = row_sets.codes(
            zip(self.flips.tolist(), self.route.right_turns(row_sets)),
            len(self.values) - 1,
        )
        return self.values.take(codes.take(row_indices))
