"""A vantage-point tree over 64-bit fingerprints (Yianilos, 1993), with vectorized batch queries.

Each node splits its points by Hamming distance to a vantage point: those within ``radius`` go to
the inner child, the rest to the outer child. By the triangle inequality, if two points differ in at
most ``reach`` bits, their distances to the vantage point differ by at most ``reach``. A query
therefore visits both children only if it is that close to the boundary.

Distances can be restricted to a *field*, defined by a bitmask. The tree then supports searches
within that field's smaller distance threshold, and prunes far more branches.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

ALL_BITS = (1 << 64) - 1

_NODE_DTYPE = np.dtype(
    [
        ("vantage", "u8"),
        ("mask", "u8"),
        ("radius", "i2"),
        ("reach", "i2"),
        ("inside", "i4"),
        ("leaf", "i4"),
    ],
    align=True,
)
_NOT_A_LEAF = -1


class BitField(NamedTuple):
    """A fingerprint bitmask and the maximum Hamming distance for a match within those bits."""

    mask: int
    reach: int


class VantageTree(NamedTuple):
    """An array-backed tree with the root at index 0 and each outer child right after its inner sibling."""

    nodes: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, fields: list[BitField], leaf_size: int
    ) -> VantageTree:
        """Build a tree, splitting nodes larger than ``leaf_size`` on the first field in which their points differ.

        Leaves are numbered from 0 in depth-first order, inner subtree first.
        """
        nodes: list[tuple] = [()]
        stack, n_leaves = [(0, points)], 0
        while stack:
            node_idx, node_points = stack.pop()
            split = (
                _choose_split(node_points, fields)
                if len(node_points) > leaf_size
                else None
            )
            if split is None:
                nodes[node_idx] = (0, 0, 0, 0, 0, n_leaves)
                n_leaves += 1
            else:
                vantage, field, radius, is_inside = split
                nodes[node_idx] = (
                    vantage,
                    field.mask,
                    radius,
                    field.reach,
                    len(nodes),
                    _NOT_A_LEAF,
                )
                stack += [
                    (len(nodes) + 1, node_points[~is_inside]),
                    (len(nodes), node_points[is_inside]),
                ]
                nodes += [(), ()]
        return cls(np.array(nodes, _NODE_DTYPE))

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the leaf that each point belongs to."""
        point_idx, leaf_ids = self._descend(points, across=False)
        assignments = np.empty(len(points), np.int32)
        assignments[point_idx] = leaf_ids
        return assignments

    def within_reach(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (query index, leaf id) pairs for every leaf that may contain a match."""
        return self._descend(queries, across=True)

    def _descend(
        self, points: np.ndarray, across: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        point_idx = np.arange(len(points))
        node_idx = np.zeros(len(points), np.int32)
        result_points = [point_idx[:0]]
        result_leaves = [node_idx[:0]]
        while len(point_idx):
            node = self.nodes.take(node_idx)
            is_leaf = node["leaf"] != _NOT_A_LEAF
            result_points.append(point_idx[is_leaf])
            result_leaves.append(node["leaf"][is_leaf])

            margin = (
                np.bitwise_count((points[point_idx] ^ node["vantage"]) & node["mask"])
                - node["radius"]
            )
            tolerance = node["reach"] * across
            visit_inner = ~is_leaf & (margin <= tolerance)
            visit_outer = ~is_leaf & (margin > -tolerance)
            point_idx = np.concatenate([point_idx[visit_inner], point_idx[visit_outer]])
            node_idx = np.concatenate(
                [node["inside"][visit_inner], node["inside"][visit_outer] + 1]
            )
        return np.concatenate(result_points), np.concatenate(result_leaves)


def _choose_split(
    points: np.ndarray, fields: list[BitField]
) -> tuple[int, BitField, int, np.ndarray] | None:
    """Choose a vantage point and the radius that splits ``points`` most evenly; return None if no field varies."""
    vantage = points[len(points) // 3]
    for field in fields:
        distances = np.bitwise_count((points ^ vantage) & np.uint64(field.mask))
        cumulative_counts = np.bincount(distances).cumsum()[:-1]
        if len(cumulative_counts):
            radius = int(np.abs(2 * cumulative_counts - len(points)).argmin())
            return int(vantage), field, radius, distances <= radius
    return None
