"""A hierarchical navigable small-world graph over unit vectors, in NumPy.

Nodes come in random order and each upper layer holds the first sixteenth of
the one below, so a layer is its own prefix.  Many queries walk the graph side
by side: every step expands the best open node of each query's beam.
"""

from __future__ import annotations

import numpy as np

LINKS = 16
_BUILD_BEAM = 32
_TOP = 64


def _best(ids: np.ndarray, alike: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` most similar entries of each row, best first."""
    order = np.argsort(-alike, axis=1, kind="stable")[:, :width]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(alike, order, 1)


class NavigableGraph:
    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.layers = []  # top first; neighbours of each node, -1 where it has fewer
        sizes = [len(vectors)]
        while sizes[-1] > _TOP:
            sizes.append(-(-sizes[-1] // 16))
        for size in reversed(sizes):
            self._build(size)

    def _build(self, size: int) -> None:
        near = np.full((size, LINKS), -1, np.int32)
        upper = list(self.layers)
        done = 0
        while done < size:
            # the nodes of the layer above come first, so it leads into this one
            last = min(size, max(_TOP, len(upper[-1]) if upper else 0, done + done // 4 + 1))
            fresh = np.arange(done, last)
            own = self.vectors[done:last]
            alike = own @ own.T
            np.fill_diagonal(alike, -np.inf)
            ids, alike = _best(np.broadcast_to(fresh, alike.shape), alike, LINKS)
            if done:
                self.layers = [*upper, near[:done]]
                far, far_alike = self.search(own, _BUILD_BEAM)
                ids = np.concatenate((ids, far), 1)
                alike = np.concatenate((alike, far_alike), 1)
            near[done:last] = self._chosen(fresh, ids, alike)
            self._link_back(near, fresh)
            done = last
        self.layers = [*upper, near]

    def _chosen(self, nodes: np.ndarray, ids: np.ndarray, alike: np.ndarray) -> np.ndarray:
        """Neighbours in different directions first: one that is closer to a
        chosen neighbour than to the node only fills free places."""
        chosen = np.full((len(nodes), LINKS), -1, np.int32)
        for low in range(0, len(nodes), 512):
            i, a = _best(ids[low:low + 512], alike[low:low + 512], ids.shape[1])
            there = self.vectors[i]
            between = there @ there.transpose(0, 2, 1)
            kept = np.zeros(i.shape, bool)
            for c in range(i.shape[1]):
                rival = np.where(kept, between[:, c], -np.inf).max(axis=1)
                kept[:, c] = (a[:, c] > rival) & np.isfinite(a[:, c])
            i, a = _best(i, np.where(np.isfinite(a), a + 4.0 * kept, a), LINKS)
            chosen[low:low + 512, :i.shape[1]] = np.where(np.isfinite(a), i, -1)
        return chosen

    def _link_back(self, near: np.ndarray, fresh: np.ndarray) -> None:
        """Add the fresh nodes to their neighbours' lists."""
        source = np.repeat(fresh, LINKS)
        target = near[fresh].ravel()
        source, target = source[target >= 0], target[target >= 0]
        if not len(target):
            return
        alike = np.einsum("ij,ij->i", self.vectors[source], self.vectors[target])
        order = np.lexsort((-alike, target))
        source, target, alike = source[order], target[order], alike[order]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        row = np.repeat(np.arange(len(nodes)), count)
        place = np.arange(len(target)) - first[row]
        fits = place < 2 * LINKS
        ids = np.full((len(nodes), 3 * LINKS), -1, np.int32)
        ids[row[fits], place[fits]] = source[fits]
        ids[:, 2 * LINKS:] = near[nodes]
        for low in range(0, len(nodes), 2048):
            part = slice(low, low + 2048)
            i = ids[part]
            a = np.einsum("ij,ikj->ik", self.vectors[nodes[part]], self.vectors[i])
            a[i < 0] = -np.inf
            in_order = np.sort(i, axis=1)  # a node may be in both lists
            if (np.diff(in_order, axis=1)[in_order[:, 1:] >= 0] == 0).any():
                same = (i[:, 2 * LINKS:, None] == i[:, None, :2 * LINKS]).any(axis=2)
                a[:, 2 * LINKS:][same] = -np.inf
            near[nodes[part]] = self._chosen(nodes[part], i, a)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The nodes in each query's final beam, best first, and their cosines;
        -1 and -inf where fewer were found."""
        ids, alike = [], []
        for low in range(0, len(queries), 1024):
            part = queries[low:low + 1024]
            start = np.zeros((len(part), 1), np.int32)
            for i, near in enumerate(self.layers):
                last = i == len(self.layers) - 1
                found = self._walk(near, part, start, beam if last else 4)
                start = found[0]
            ids.append(found[0])
            alike.append(found[1])
        return np.concatenate(ids), np.concatenate(alike)

    def _walk(self, near, queries, start, beam):
        count = len(queries)
        ids = np.full((count, beam), -1, np.int32)
        alike = np.full((count, beam), -np.inf, np.float32)
        width = min(start.shape[1], beam)
        ids[:, :width] = start[:, :width]
        known = ids >= 0
        alike[known] = np.einsum("ij,ij->i", queries[np.nonzero(known)[0]],
                                 self.vectors[ids[known]])
        seen = np.zeros((count, len(near) + 1), bool)  # the last column stands for "none"
        seen[:, -1] = True
        seen[np.nonzero(known)[0], ids[known]] = True
        open_ = known.copy()
        active = np.arange(count)
        while len(active):
            best = np.where(open_[active], alike[active], -np.inf).argmax(axis=1)
            going = open_[active, best]
            active, best = active[going], best[going]
            if not len(active):
                break
            open_[active, best] = False
            around = near[ids[active, best]]
            new = ~seen[active[:, None], around]
            seen[active[:, None], around] = True
            sims = np.einsum("ij,ikj->ik", queries[active], self.vectors[around])
            sims[~new] = -np.inf
            all_alike = np.concatenate((alike[active], sims), 1)
            order = np.argpartition(-all_alike, beam - 1, axis=1)[:, :beam]
            alike[active] = np.take_along_axis(all_alike, order, 1)
            ids[active] = np.take_along_axis(np.concatenate((ids[active], around), 1), order, 1)
            open_[active] = np.take_along_axis(
                np.concatenate((open_[active], new), 1), order, 1) & np.isfinite(alike[active])
        ids[~np.isfinite(alike)] = -1
        return _best(ids, alike, beam)
