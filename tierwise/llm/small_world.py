"""A navigable small-world graph in layers, held in flat neighbour arrays.

Every point is in layer 0 and, with a chance falling by the number of links, in the
layers above. A search walks from the top layer down and keeps the best points found
so far; it runs for many queries at once. Nearness is the inner product.
"""

from __future__ import annotations

import numpy as np

LINKS = 16
BUILD_BEAM = 60
STEP = 4
QUERY_BATCH = 256


def _top(scores: np.ndarray, n: int) -> np.ndarray:
    """Columns of the ``n`` largest scores of each row, in no order."""
    if scores.shape[1] <= n:
        return np.broadcast_to(np.arange(scores.shape[1]), scores.shape)
    return np.argpartition(-scores, n - 1, axis=1)[:, :n]


class SmallWorld:
    """Index of points of length at most 1; each point has up to ``2 * links`` neighbours."""

    def __init__(self, points: np.ndarray, links: int = LINKS, beam: int = BUILD_BEAM, seed: int = 5):
        # Lengths are made equal by one more coordinate: then the largest product is the nearest point.
        extra = np.sqrt(np.maximum(0, 1 - (points ** 2).sum(1)))
        level = np.floor(-np.log(np.random.default_rng(seed).random(len(points))) / np.log(links))
        self.order = np.argsort(-level, kind="stable")
        self.points = np.column_stack([points, extra]).astype(np.float32)[self.order]
        sizes = [int((level >= k).sum()) for k in range(int(level.max(initial=0)) + 1)]
        self.layers: list[np.ndarray] = []
        for size in reversed(sizes):
            self.layers.append(self._layer(size, links, beam))

    def _layer(self, size: int, links: int, beam: int) -> np.ndarray:
        """Neighbours of the first ``size`` points; own choices first, then points that chose it."""
        near = np.full((size, 2 * links), -1, np.int32)
        score = np.full((size, links), -np.inf, np.float32)
        done = 0
        while done < size:
            batch = np.arange(done, min(size, done + max(256, min(1024, done // 2))))
            own = self.points[batch]
            among = own @ own.T
            np.fill_diagonal(among, -np.inf)
            cols = _top(among, links)
            ids, scores = batch[cols], np.take_along_axis(among, cols, 1)
            if done:
                entry = self._entries(own)
                found, value = self._walk(near[:done], own, np.where(entry < done, entry, 0), beam)
                ids, scores = np.hstack([ids, found]), np.hstack([scores, value])
            ids, scores = self._spread(ids, scores, links)
            near[batch, :ids.shape[1]] = ids
            self._answer(near, score, np.repeat(batch, ids.shape[1]), ids.ravel(), scores.ravel(), links)
            done = batch[-1] + 1
        return near

    def _spread(self, ids: np.ndarray, scores: np.ndarray, links: int) -> tuple[np.ndarray, np.ndarray]:
        """Choose near points that are not nearer to one already chosen, then the nearest others."""
        order = np.argsort(-scores, axis=1)[:, :2 * links]
        ids, scores = np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)
        place = self.points[ids]
        mutual = place @ place.transpose(0, 2, 1)
        chosen = np.zeros(ids.shape, bool)
        for k in range(ids.shape[1]):
            nearer = (mutual[:, k, :k] > scores[:, k, None]) & chosen[:, :k]
            chosen[:, k] = ~nearer.any(1) & np.isfinite(scores[:, k])
        first = np.argsort(~chosen, axis=1, kind="stable")[:, :links]
        ids, scores = np.take_along_axis(ids, first, 1), np.take_along_axis(scores, first, 1)
        return np.where(np.isfinite(scores), ids, -1), scores

    @staticmethod
    def _answer(near: np.ndarray, score: np.ndarray, chooser: np.ndarray, chosen: np.ndarray,
                value: np.ndarray, links: int) -> None:
        """Let chosen points keep the nearest of those that chose them."""
        real = chosen >= 0
        chooser, chosen, value = chooser[real], chosen[real], value[real]
        touched = np.unique(chosen)
        who = np.concatenate([np.repeat(touched, links), chosen])
        ids = np.concatenate([near[touched, links:].ravel(), chooser])
        value = np.concatenate([score[touched].ravel(), value])
        order = np.lexsort((-value, who))
        who, ids, value = who[order], ids[order], value[order]
        rank = np.arange(len(who)) - np.searchsorted(who, who)
        keep = rank < links
        near[who[keep], links + rank[keep]] = ids[keep]
        score[who[keep], rank[keep]] = value[keep]

    def _entries(self, queries: np.ndarray, until: int | None = None) -> np.ndarray:
        """The best points of the upper layers, to start from."""
        entry = np.zeros((len(queries), 1), np.int64)
        for layer in self.layers[:until]:
            entry = self._walk(layer, queries, entry, 2 * STEP)[0]
        return entry

    def _walk(self, near: np.ndarray, queries: np.ndarray, entry: np.ndarray,
              beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` best points found from ``entry`` on, and their products with the query."""
        parts = [self._walk_batch(near, queries[k:k + QUERY_BATCH], entry[k:k + QUERY_BATCH], beam)
                 for k in range(0, len(queries), QUERY_BATCH)]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _walk_batch(self, near: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int):
        q = len(queries)
        seen = np.zeros((q, len(near) + 1), bool)  # the last column stands for "no neighbour"
        seen[:, -1] = True
        ids = np.full((q, beam), -1, np.int64)
        score = np.full((q, beam), -np.inf, np.float32)
        open_ = np.zeros((q, beam), bool)
        rows, fresh = np.arange(q), entry
        while True:
            fresh = np.sort(fresh, axis=1)
            fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = -1
            new = ~seen[rows[:, None], fresh]
            seen[rows[:, None], fresh] = True
            r, c = np.nonzero(new)
            value = np.full(fresh.shape, -np.inf, np.float32)
            value[r, c] = np.einsum("ij,ij->i", self.points[fresh[r, c]], queries[rows[r]])
            all_ids, all_score = np.hstack([ids[rows], fresh]), np.hstack([score[rows], value])
            all_open = np.hstack([open_[rows], new])
            best = _top(all_score, beam)
            ids[rows], score[rows] = np.take_along_axis(all_ids, best, 1), np.take_along_axis(all_score, best, 1)
            open_[rows] = np.take_along_axis(all_open, best, 1)
            rows = rows[open_[rows].any(1)]
            if not len(rows):
                break
            pick = _top(np.where(open_[rows], score[rows], -np.inf), STEP)
            real = np.take_along_axis(open_[rows], pick, 1)
            at = np.take_along_axis(ids[rows], pick, 1)
            open_[rows[:, None], pick] = False
            fresh = np.where(real[:, :, None], near[at], -1).reshape(len(rows), -1).astype(np.int64)
        return ids, score

    def search(self, queries: np.ndarray, n: int, beam: int) -> np.ndarray:
        """Numbers of about the ``n`` nearest points of each query; -1 where there are fewer."""
        queries = np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32)
        ids, score = self._walk(self.layers[-1], queries, self._entries(queries, -1), max(beam, n))
        best = np.take_along_axis(ids, np.argsort(-score, axis=1)[:, :n], 1)
        return np.where(best >= 0, self.order[best], -1)
