"""A cover tree that finds the vectors of the highest inner products with a query, within bounds.

Every vector gets one more component that brings all of them to the same norm, so they lie on a
sphere and the inner product with a query depends only on the angle to it. A node covers the
vectors within a radius of its centre, and its children those within smaller radii; centre and
radius bound the inner products of all that a node holds.
"""

from __future__ import annotations

from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import count

import numpy as np

#: Rows that a node may hold without being split.
LEAF_ROWS = 512
#: Rows that children must hold on average; where vectors lie too far apart for that, a split saves nothing.
CHILD_ROWS = 64
#: A child's radius as a share of its parent's.
SHRINK = 0.9


@dataclass
class _Node:
    """``centres`` and ``angles`` are those of the children; a leaf has ``rows`` instead."""

    rows: np.ndarray | None = None
    children: list[_Node] | None = None
    centres: np.ndarray | None = None
    angles: np.ndarray | None = None


class CoverTree:
    """Vectors with an id and a label each; scores are exact while they stay below 2 ** 53."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        squares = np.einsum("ij,ij->i", vectors, vectors)
        self.norm = float(np.sqrt(squares.max(initial=0.0))) or 1.0
        lifted = np.column_stack([vectors, np.sqrt(np.maximum(self.norm ** 2 - squares, 0.0))]) / self.norm
        self.root = self._build(lifted, np.arange(len(ids)), 2.0)

    def _build(self, lifted: np.ndarray, rows: np.ndarray, radius: float) -> _Node:
        """Cover ``rows`` by children of a smaller radius: the first row not covered yet is the next centre."""
        groups, centres, angles, left = [], [], [], rows
        while len(left) and len(rows) > LEAF_ROWS and radius > 1e-6:
            centre = lifted[left[0]]
            far = np.sqrt(np.maximum(2 - 2 * (lifted[left] @ centre), 0.0))
            near = far <= radius * SHRINK
            near[0] = True
            covered = float(far[near].max())
            centres.append(centre)
            angles.append(2 * np.arcsin(min(1.0, covered / 2)))
            groups.append((left[near], covered))
            left = left[~near]
            if len(groups) * CHILD_ROWS > len(rows):
                break
        if len(left) or not groups:
            return _Node(rows=rows)
        return _Node(None, [self._build(lifted, *group) for group in groups], np.array(centres), np.array(angles))

    def search(self, query: np.ndarray, k: int, low: float, high: float, own_id: int, label: int,
               same_label: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows with a score from ``low`` to ``high``, ties by smaller id.

        Rows of ``own_id`` are left out, and so are those of another label than ``label``, or of
        that label unless ``same_label``. The node that may hold the highest score comes first;
        those whose scores all lie outside the bounds, or below the ``k`` best so far, are skipped.
        """
        length = float(np.sqrt(query @ query))
        slack = 1e-6 * (length * self.norm + 1)
        ids, scores = np.empty(0, self.ids.dtype), np.empty(0)
        order = count()
        waiting = [(-np.inf, next(order), self.root)]
        while waiting:
            best, _, node = heappop(waiting)
            if len(ids) == k and -best < scores[-1]:
                break
            if node.rows is not None:
                found = self.vectors[node.rows] @ query
                wanted = (found >= max(low, scores[-1] if len(ids) == k else low)) & (found <= high)
                rows, found = node.rows[wanted], found[wanted]
                fits = ((self.labels[rows] == label) == same_label) & (self.ids[rows] != own_id)
                ids, scores = np.concatenate([ids, self.ids[rows[fits]]]), np.concatenate([scores, found[fits]])
                first = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[first], scores[first]
                continue
            cosines = node.centres[:, :-1] @ query / (length or 1.0)
            angles = np.arccos(np.clip(cosines, -1, 1))
            reach = length * self.norm
            most = reach * np.cos(np.maximum(angles - node.angles, 0)) + slack
            least = reach * np.cos(np.minimum(angles + node.angles, np.pi)) - slack
            for n in np.flatnonzero((most >= low) & (least <= high)):
                heappush(waiting, (-min(most[n], high), next(order), node.children[n]))
        return ids, scores
