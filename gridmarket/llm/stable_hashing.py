"""Multi-probe p-stable locality-sensitive hashing (Datar et al., 2004; Lv et al., 2007).

Each hash function quantizes a Gaussian projection into fixed-width slots, and a table's bucket key combines the slots
of several functions. A near neighbour outside the query's bucket is most likely in an adjacent slot, across the
boundaries closest to the query. Probing those buckets as well achieves the recall of many more tables.
"""

import heapq
from dataclasses import dataclass, replace

import numpy as np

_FUNCTION_COUNTS = (10, 16, 24)
_WIDTH_RANGE = (2.0**-8, 2.0**8)


@dataclass(frozen=True)
class HashTables:
    """Hash functions for a set of LSH tables, over vectors with norm at most ``max_norm``.

    Rows are scaled by ``max_norm`` and mapped onto the unit sphere with an extra coordinate; queries are normalized.
    This reduces maximum inner product search to nearest-neighbour search by Euclidean distance, which these hashes
    preserve.
    """

    max_norm: float
    width: float
    n_probes: int
    directions: np.ndarray  # shape (tables, dimensions + 1, functions)
    shifts: np.ndarray  # shape (tables, functions), as fractions of the width
    mixers: (
        np.ndarray
    )  # shape (tables, functions); a bucket key is sum(slot * mixer), wrapping on overflow
    perturbations: (
        np.ndarray
    )  # shape (sets, boundaries); mask of the boundaries a probe crosses, nearest first

    @classmethod
    def draw(
        cls,
        n_dimensions: int,
        max_norm: float,
        n_tables: int,
        n_functions: int,
        n_probes: int,
    ) -> "HashTables":
        """Generate random tables of width 1 from a fixed seed. With no hash functions, each table has one bucket."""
        rng = np.random.default_rng(0)
        shape = (n_tables, n_functions)
        directions = rng.standard_normal((n_tables, n_dimensions + 1, n_functions))
        mixers = rng.integers(-(2**63), 2**63, shape)
        perturbations = generate_probe_perturbations(n_functions, 3 * n_probes)
        return cls(
            max_norm,
            1.0,
            n_probes,
            directions,
            rng.random(shape),
            mixers,
            perturbations,
        )

    @property
    def n_dimensions(self) -> int:
        """The dimensionality of the input vectors."""
        return self.directions.shape[1] - 1

    def buckets(self, vectors: np.ndarray, table_index: int) -> np.ndarray:
        """Return the bucket key of each vector in the given table."""
        scaled = vectors / self.max_norm
        extra_coord = np.sqrt(np.maximum(0, 1 - np.square(scaled).sum(axis=1)))
        return (
            np.floor(self._project(scaled, extra_coord, table_index)).astype(np.int64)
            @ self.mixers[table_index]
        )

    def probes(self, queries: np.ndarray, table_index: int) -> np.ndarray:
        """Return the bucket keys to probe for each query, best first, starting with the query's own bucket.

        The probability that a bucket contains a neighbour decreases with the sum of squared distances to the
        boundaries crossed to reach it.
        """
        projected = self._project(
            queries / np.linalg.norm(queries, axis=1)[:, None],
            np.zeros(len(queries)),
            table_index,
        )
        slots = np.floor(projected)
        mixers = self.mixers[table_index]
        distances = np.hstack([projected - slots, slots + 1 - projected])
        boundary_order = np.argsort(distances, axis=1)
        costs = (
            np.square(np.take_along_axis(distances, boundary_order, axis=1))
            @ self.perturbations.T
        )
        key_deltas = (
            np.concatenate([-mixers, mixers])[boundary_order] @ self.perturbations.T
        )
        probe_order = np.argsort(costs, axis=1)[:, : self.n_probes]
        return (slots.astype(np.int64) @ mixers)[:, None] + np.take_along_axis(
            key_deltas, probe_order, axis=1
        )

    def _project(
        self, vectors: np.ndarray, extra_coord: np.ndarray, table_index: int
    ) -> np.ndarray:
        return (
            np.column_stack([vectors, extra_coord])
            @ self.directions[table_index]
            / self.width
            + self.shifts[table_index]
        )


def generate_probe_perturbations(n_functions: int, n_sets: int) -> np.ndarray:
    """Return the ``n_sets`` perturbation sets with the lowest expected cost, as 0/1 masks over slot boundaries.

    Boundaries are indexed by distance from the query, so ``j`` and ``2 * n_functions - 1 - j`` are opposite sides of
    the same slot and are mutually exclusive.
    """
    rank = np.arange(1, n_functions + 1)
    near_costs = rank * (rank + 1) / (4 * (n_functions + 1) * (n_functions + 2))
    costs = [*near_costs, *(1 - rank / (n_functions + 1) + near_costs)[::-1]]
    selected = [()]
    heap = [(costs[0], (0,))] if costs else []
    while heap and len(selected) < n_sets:
        _, perturbation = heapq.heappop(heap)
        if not any(
            len(costs) - 1 - boundary in perturbation for boundary in perturbation
        ):
            selected.append(perturbation)
        if (next_boundary := perturbation[-1] + 1) < len(costs):
            for successor in (*perturbation[:-1], next_boundary), (
                *perturbation,
                next_boundary,
            ):
                heapq.heappush(
                    heap, (sum(costs[boundary] for boundary in successor), successor)
                )
    return np.array(
        [
            [boundary in perturbation for boundary in range(len(costs))]
            for perturbation in selected
        ],
        np.int64,
    )


@dataclass(frozen=True)
class TuningSample:
    """Tuning data: sampled queries, their true neighbours in the full dataset, and sampled rows to estimate cost."""

    queries: np.ndarray
    neighbours: np.ndarray
    query_of_neighbour: np.ndarray
    rows: np.ndarray

    def recall(self, tables: HashTables) -> float:
        """Return the fraction of true neighbours found by at least one probe."""
        found = np.zeros(len(self.neighbours), bool)
        for table_index in range(len(tables.shifts)):
            probes = tables.probes(self.queries, table_index)[self.query_of_neighbour]
            found |= (
                probes == tables.buckets(self.neighbours, table_index)[:, None]
            ).any(axis=1)
        return found.mean()

    def scored_share(self, tables: HashTables) -> float:
        """Return the mean number of candidates per query across all tables, as a fraction of the row count."""
        n_candidates = 0
        for table_index in range(len(tables.shifts)):
            keys = np.sort(tables.buckets(self.rows, table_index))
            probes = tables.probes(self.queries, table_index)
            n_candidates += (
                np.searchsorted(keys, probes, side="right")
                - np.searchsorted(keys, probes)
            ).sum()
        return n_candidates / (len(self.queries) * len(self.rows))

    def cheapest_tables(
        self, max_norm: float, n_tables: int, n_probes: int, min_recall: float
    ) -> HashTables:
        """Return tables with the function count and width that reach ``min_recall`` with the fewest candidates."""
        untuned_tables = (
            HashTables.draw(self.rows.shape[1], max_norm, n_tables, n, n_probes)
            for n in _FUNCTION_COUNTS
        )
        return min(
            (self._narrowest(tables, min_recall) for tables in untuned_tables),
            key=self.scored_share,
        )

    def _narrowest(self, tables: HashTables, min_recall: float) -> HashTables:
        low, high = _WIDTH_RANGE
        while high > 1.03 * low:
            width = (low * high) ** 0.5
            low, high = (
                (low, width)
                if self.recall(replace(tables, width=width)) >= min_recall
                else (width, high)
            )
        return replace(tables, width=high)
