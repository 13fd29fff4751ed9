"""Cover trees over small integer vectors, used to assign whole groups of points to their nearest entry at once.

A node is a run of points in tree order. Its first point is its centre, its
radius reaches all its points, and the centres of its children lie further
apart than the bound of their level, which halves from level to level. Running
sums over the tree order give the sum of any node's points in one subtraction.
"""

from __future__ import annotations

import numpy as np

#: Nodes of at most so many points have no children: comparing the points is cheaper.
LEAF_POINTS = 16


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer points to integer entries, as long as they stay below 2^53."""
    points, entries = points.astype(float), entries.astype(float)
    return (points**2).sum(1)[:, None] - 2 * points @ entries.T + (entries**2).sum(1)


class CoverTree:
    """``order`` (point numbers in tree order) and the nodes: ``first``, ``end``, ``radius`` and child range."""

    def __init__(self, order: np.ndarray, nodes: np.ndarray, radius: np.ndarray):
        self.order, self.nodes, self.radius = order, nodes, radius

    @classmethod
    def build(cls, points: np.ndarray) -> CoverTree:
        """The tree of at least one point; equal points may repeat."""
        order = np.arange(len(points))
        moved = points.astype(float)
        first, end = np.array([0]), np.array([len(points)])
        radius = _radii(moved, first, end)
        parts, radii, links = [np.array([[0, len(points), 0, 0]])], [radius], []
        ids, bound = np.array([0]), float(radius[0])
        count = 1
        while True:
            bound /= 2
            open_ = (end - first > LEAF_POINTS) & (radius > 0)
            first, end, radius, ids = first[open_], end[open_], radius[open_], ids[open_]
            if not len(first):
                break
            split = radius > bound
            if not split.any():
                continue
            place, child = _children(moved, first[split], end[split], bound)
            # Points move next to those that share their centre; each centre comes first, as it has the lowest place.
            group = np.repeat(np.arange(int(split.sum())), (end - first)[split])
            sorted_ = np.lexsort((place, child, group))
            order[place], moved[place] = order[place[sorted_]], moved[place[sorted_]]
            group, child = group[sorted_], child[sorted_]
            opens = np.flatnonzero(np.append(True, (np.diff(group) != 0) | (np.diff(child) != 0)))
            new_first, new_end = place[opens], place[np.append(opens[1:], len(place)) - 1] + 1
            new_radius = _radii(moved, new_first, new_end)
            new_ids = count + np.arange(len(new_first))
            borders = np.searchsorted(group[opens], np.arange(int(split.sum()) + 1))
            links.append((ids[split], count + borders[:-1], count + borders[1:]))
            parts.append(np.column_stack([new_first, new_end, np.zeros((len(new_first), 2), np.int64)]))
            radii.append(new_radius)
            count += len(new_first)
            first, end = np.append(first[~split], new_first), np.append(end[~split], new_end)
            radius, ids = np.append(radius[~split], new_radius), np.append(ids[~split], new_ids)
        nodes = np.concatenate(parts)
        for parents, child, last in links:
            nodes[parents, 2], nodes[parents, 3] = child, last
        return cls(order, nodes, np.concatenate(radii))

    def assign(self, points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nearest entry of each point (the lowest of equally near ones), and the count and sum of each entry's points.

        ``points`` are in the order that the tree was built from. A node whose
        centre is nearer to one entry than to any other by more than twice the
        radius belongs to it as a whole. Others pass on to their children, and
        leaves compare their points.
        """
        distinct, lowest = np.unique(entries, axis=0, return_index=True)
        lowest_first = np.argsort(lowest)
        distinct, lowest = distinct[lowest_first], lowest[lowest_first]
        moved = points[self.order]
        sums = np.zeros((len(points) + 1, points.shape[1]), np.int64)
        np.cumsum(moved, axis=0, out=sums[1:])
        steps = np.zeros(len(points) + 1, np.int64)
        counts, totals = np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
        labels = np.zeros(len(points), np.int64)
        exact = []
        open_ = np.array([0])
        while len(open_):
            first, end, child, last = self.nodes[open_].T
            squares = squared_distances(moved[first], distinct)
            nearest = squares.argmin(1)
            if len(distinct) > 1:
                near = np.sqrt(np.partition(squares, 1, axis=1)[:, :2])
                sure = near[:, 1] - near[:, 0] > 2 * self.radius[open_] * (1 + 1e-9) + 1e-6
            else:
                sure = np.ones(len(open_), bool)
            label = lowest[nearest[sure]]
            np.add.at(counts, label, (end - first)[sure])
            np.add.at(totals, label, sums[end[sure]] - sums[first[sure]])
            # The labels of whole runs are written as steps and summed up at the end.
            np.add.at(steps, first[sure], label)
            np.add.at(steps, end[sure], -label)
            exact.append(_ranges(first[~sure & (child == last)], end[~sure & (child == last)]))
            open_ = _ranges(child[~sure], last[~sure])
        np.cumsum(steps[:-1], out=labels)
        rest = np.concatenate(exact)
        if len(rest):
            label = lowest[squared_distances(moved[rest], distinct).argmin(1)]
            labels[rest] = label
            np.add.at(counts, label, 1)
            np.add.at(totals, label, moved[rest])
        found = np.empty_like(labels)
        found[self.order] = labels
        return found, counts, totals


def _ranges(first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers in several half-open ranges, one after the other."""
    sizes = end - first
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _radii(moved: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Largest distance from each run's first point to any of its points."""
    places = _ranges(first, end)
    off = ((moved[places] - np.repeat(moved[first], end - first, axis=0)) ** 2).sum(1)
    return np.sqrt(np.maximum.reduceat(off, np.cumsum(end - first) - (end - first)))


def _children(moved: np.ndarray, first: np.ndarray, end: np.ndarray, bound: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of all points in some nodes, and the number of the child that covers each.

    In every turn each node takes its first point without a child as a new
    centre, and the centre covers all such points within ``bound``.
    """
    places = _ranges(first, end)
    child = np.zeros(len(places), np.int64)
    rest, group, turn = np.arange(len(places)), np.repeat(np.arange(len(first)), end - first), 0
    while len(rest):
        opens = np.append(True, np.diff(group) != 0)
        centres = moved[places[rest[opens]]][np.cumsum(opens) - 1]
        covered = ((moved[places[rest]] - centres) ** 2).sum(1) <= bound * bound
        child[rest[covered]] = turn
        rest, group, turn = rest[~covered], group[~covered], turn + 1
    return places, child
