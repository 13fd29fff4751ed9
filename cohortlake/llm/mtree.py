"""Exact search for the vectors with the highest inner products, with M-trees.

The highest inner product is the smallest distance once every vector gets one
more component that makes all of them equally long (queries get a zero there).
An M-tree keeps the vectors in pages. Each page has a routing vector, a radius
that covers the page, and the distance of each of its vectors from the routing
vector. With these, the triangle inequality rules out whole pages, and single
vectors of a page, before their products are computed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Vectors or pages in one page.
PAGE = 512
#: Bounds are widened by this share, far above the rounding of distances.
SLACK = 1e-9
#: Integers up to here are exact as doubles.
EXACT = 1 << 53


def products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two integer matrices."""
    if int(np.abs(x).max(initial=0)) * int(np.abs(y).max(initial=0)) * x.shape[1] < EXACT:
        return (x.astype(float) @ y.astype(float).T).astype(np.int64)
    return x @ y.T


@dataclass
class MTree:
    """Distinct vectors in page order, and a table of nodes of which node 0 is the root.

    ``nodes`` holds for each node its routing vector's place, the range of its
    children and whether these are vectors. ``radius`` and ``from_parent``
    belong to the nodes, ``from_page`` to the vectors.
    """

    vectors: np.ndarray
    origin: np.ndarray
    nodes: np.ndarray
    radius: np.ndarray
    from_parent: np.ndarray
    from_page: np.ndarray
    longest: float

    @classmethod
    def build(cls, vectors: np.ndarray) -> MTree:
        """Load distinct vectors in bulk: deal them out to the nearest of some routing vectors until they fit a page.

        ``origin`` has the place of each vector in the input.
        """
        squares = (vectors.astype(float) ** 2).sum(1)
        longest = float(squares.max())
        height = np.sqrt(longest - squares)

        def distances(places: np.ndarray, routes: np.ndarray) -> np.ndarray:
            off = squares[places][:, None] + squares[routes] - 2.0 * products(vectors[places], vectors[routes]) + (height[places][:, None] - height[routes]) ** 2
            return np.sqrt(np.maximum(off, 0))

        everything = np.arange(len(vectors))
        root = distances(everything, np.array([0]))[:, 0]
        nodes, radius, from_parent = [[0, 0, 0, 0]], [root.max()], [0.0]
        groups, order, from_page = [(0, everything, root)], [], []
        for number, places, off in groups:
            if len(places) <= PAGE:
                nodes[number][1:] = [sum(map(len, order)), sum(map(len, order)) + len(places), 1]
                order.append(places)
                from_page.append(off)
                continue
            routes = places[np.linspace(0, len(places) - 1, min(PAGE, len(places) // PAGE + 2)).astype(int)]
            spread = distances(places, routes)
            spread[np.searchsorted(places, routes), np.arange(len(routes))] = -1
            nearest = spread.argmin(1)
            nodes[number][1:3] = [len(nodes), len(nodes) + len(routes)]
            for i, route in enumerate(routes):
                own = nearest == i
                reach = np.maximum(spread[own, i], 0)
                groups.append((len(nodes), places[own], reach))
                nodes.append([int(route), 0, 0, 0])
                radius.append(reach.max())
                from_parent.append(float(distances(np.array([route]), np.array([nodes[number][0]]))[0, 0]))
        origin = np.concatenate(order)
        table = np.array(nodes)
        table[:, 0] = np.argsort(origin)[table[:, 0]]
        return cls(vectors[origin], origin, table, np.array(radius), np.array(from_parent), np.concatenate(from_page), longest)

    def search(self, queries: np.ndarray, best: Best) -> None:
        """Add to ``best`` whatever belongs to the highest products of each query, nearest pages first."""
        lengths = (queries.astype(float) ** 2).sum(1)
        base = (lengths + self.longest) / 2
        allowance = SLACK * (base + 1)

        def highest(near: np.ndarray, of: np.ndarray) -> np.ndarray:
            """The highest product that any vector at distance ``near`` or more can have."""
            return base[of] - np.maximum(near, 0) ** 2 / 2 + allowance[of]

        def distance(of: np.ndarray, places: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(2 * (base[of][:, None] - products(queries[of], self.vectors[places])), 0))

        # What each query can still find in each node; nodes not reached yet, or done, promise nothing.
        promise = np.full((len(queries), len(self.nodes)), -np.inf)
        promise[:, 0] = np.inf
        measured = np.zeros((len(queries), len(self.nodes)))
        measured[:, 0] = distance(np.arange(len(queries)), self.nodes[:1, 0])[:, 0]
        width = 1
        while True:
            # Each turn a query opens twice as many of its most promising nodes as before: many queries then share the work on a node.
            width = min(2 * width, len(self.nodes))
            chosen = np.argpartition(-promise, width - 1, axis=1)[:, :width]
            query, place = np.nonzero(np.take_along_axis(promise, chosen, 1) >= best.least[:, None])
            if not len(query):
                return
            node = chosen[query, place]
            order = np.argsort(node, kind="stable")
            query, node = query[order], node[order]
            for of in np.split(np.arange(len(node)), np.flatnonzero(np.diff(node)) + 1):
                number, of = node[of[0]], query[of]
                of, promise[of, number] = of[promise[of, number] >= best.least[of]], -np.inf
                _, first, end, holds_vectors = self.nodes[number]
                known = measured[of, number][:, None]
                least = best.least[of][:, None]
                if holds_vectors:
                    possible = highest(np.abs(known - self.from_page[first:end]), of[:, None]) >= least
                    wanted = first + np.flatnonzero(possible.any(0))
                    if len(wanted):
                        best.offer(of, products(queries[of], self.vectors[wanted]), self.origin[wanted])
                else:
                    children = np.arange(first, end)
                    near = np.abs(known - self.from_parent[children]) - self.radius[children]
                    wanted = children[(highest(near, of[:, None]) >= least).any(0)]
                    if len(wanted):
                        measured[np.ix_(of, wanted)] = off = distance(of, self.nodes[wanted, 0])
                        promise[np.ix_(of, wanted)] = highest(off - self.radius[wanted], of[:, None])


class Best:
    """The highest products of each query so far, falling; of equal ones those with the lowest ids.

    A query never finds its own id. Unused places hold the score ``NONE``.
    """

    NONE = np.iinfo(np.int64).min
    #: What a score must reach while answers are missing: more than nodes without promise have.
    ANY = -np.finfo(float).max

    def __init__(self, query_ids: np.ndarray, count: int):
        self._queries = query_ids
        self.ids = np.zeros((len(query_ids), count), np.int64)
        self.scores = np.full((len(query_ids), count), self.NONE)
        self.least = np.full(len(query_ids), self.ANY)

    def look_in(self, ids: np.ndarray, starts: np.ndarray) -> None:
        """Place ``i`` of the next tree stands for the ids from ``starts[i]`` up to ``starts[i + 1]``."""
        self._names, self._starts = ids, starts

    def offer(self, of: np.ndarray, scores: np.ndarray, places: np.ndarray) -> None:
        """Take what is high enough of the products of some queries with the vectors at some places."""
        count = self.ids.shape[1]
        least = self.least[of]
        if scores.shape[1] > count + 1:
            # One more than wanted, as a query may meet itself.
            least = np.maximum(least, np.partition(scores, -count - 1, axis=1)[:, -count - 1])
        row, column = np.nonzero(scores >= least[:, None])
        first, size = self._starts[places[column]], np.diff(self._starts)[places[column]]
        ids = self._names[np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())]
        row, score = np.repeat(row, size), np.repeat(scores[row, column], size)
        other = ids != self._queries[of[row]]
        row = np.concatenate([np.repeat(np.arange(len(of)), count), row[other]])
        ids = np.concatenate([self.ids[of].ravel(), ids[other]])
        score = np.concatenate([self.scores[of].ravel(), score[other]])
        order = np.lexsort((ids, ~score, row))  # ~ turns the order round without overflow
        opens = np.searchsorted(row[order], np.arange(len(of)))
        top = order[opens[:, None] + np.arange(count)]
        self.ids[of], self.scores[of] = ids[top], score[top]
        last = score[top[:, -1]]
        self.least[of] = np.where(last == self.NONE, self.ANY, last)
