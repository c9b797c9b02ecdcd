"""Exact top-k inner product search over a pivot-distance index (based on iDistance; Jagadish et al., 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot. Sorting by distance splits a pivot's vectors
into annuli. The triangle inequality gives a lower bound on the distance from a query to any vector in an annulus, and
since ``2 q.x = |q|^2 + |x|^2 - |q - x|^2``, also an upper bound on the score. Annuli whose upper bound is below the
query's current k-th best score (its threshold, stored as ``floor``) are pruned without affecting the result.

Queries probe pivots in waves, nearest first, and carry their thresholds into the next wave. They are shuffled to the
index's cells (shards of bounded size) and scored in blocks. Only the pivots are sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.batches import (
    list_array_to_matrix,
    matrix_to_list_array,
    sizes_to_offsets,
)
from reelpulse.llm.rows import sample_by_hash
from reelpulse.operators.ranking import first_per_group, top_n_per_group
from reelpulse.operators.sorting import Descending
from reelpulse.sources.scratch import Workspace, stage
from reelpulse.sources.tables import empty_table

SAMPLE_ROWS = 10_000
MAX_PIVOTS = 512
ROWS_PER_PIVOT = 512
CELL_ROWS = 8192
ANNULUS_ROWS = 256
WAVE_GROWTH = 16

_NO_SCORE = np.iinfo(np.int64).min
_QUERY_BLOCK_SIZE = 512
_PROBE_BATCH_SIZE = 8192
_MATCH_SCHEMA = "query_id long, vec_id long, score long"
_PROBE_SCHEMA = "cell long, id long, vector array<long>, floor long, to_pivot double"


def quantise_embeddings(embeddings: DataFrame, scale: float) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` holding ``floor(scale * x)`` for each component of ``embedding``.

    Drops rows with a null id or vector, a null or non-finite component, or a squared norm above 2^62, which could
    overflow 64-bit scores. Duplicate ids are resolved by keeping the lexicographically smallest vector.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    scaled_df = embeddings.select(F.col("vec_id").cast("long"), scaled.alias("scaled"))
    squared_norm = F.aggregate("scaled", F.lit(0.0), lambda acc, x: acc + x * x)
    valid_df = scaled_df.filter(F.col("vec_id").isNotNull() & (squared_norm <= 2.0**62))
    vectors = valid_df.select(
        "vec_id", F.transform("scaled", lambda x: F.floor(x)).alias("vector")
    )
    return stage(first_per_group(vectors, ["vec_id"], ["vector"]))


@dataclass(frozen=True)
class Pivots:
    """Per-pivot coordinates and statistics: min and max vector distance, max squared norm, and cell count."""

    points: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    squared_norm: np.ndarray
    cells: np.ndarray


@dataclass(frozen=True)
class PivotIndex:
    """The ``pivots`` and index ``entries``: each vector's ``cell``, pivot ``distance``, ``id`` and ``vector``."""

    pivots: Pivots
    entries: DataFrame


def build_index(
    vectors: DataFrame,
    pivots: int | None = None,
    cell_rows: int = CELL_ROWS,
    sample_rows: int = SAMPLE_ROWS,
) -> PivotIndex:
    """Build an index over the output of ``quantise_embeddings``, zero-padding shorter vectors.

    The pivots are k-means centroids fitted on at most ``sample_rows`` vectors; they affect performance, never results.
    A pivot with more than ``cell_rows`` vectors (e.g. due to many duplicates) is hash-partitioned into several cells.
    """
    num_vectors, dimensions = vectors.agg(
        F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
    ).first()
    vectors = vectors.select(F.col("vec_id").alias("id"), _resize_vector(dimensions))
    sample = sample_by_hash(vectors, sample_rows, "id").toArrow()["vector"]
    num_pivots = pivots or min(num_vectors // ROWS_PER_PIVOT + 1, MAX_PIVOTS)
    points = (
        _fit_k_means(list_array_to_matrix(sample).astype(float), num_pivots)
        if len(sample)
        else np.zeros((1, dimensions))
    )

    def assign_nearest_pivot(vector_batch: pa.Array) -> pa.Array:
        matrix = list_array_to_matrix(vector_batch).astype(float)
        distances = _pairwise_distances(matrix, points)
        key_fields = [
            distances.argmin(axis=1),
            distances.min(axis=1),
            _squared_norms(matrix),
        ]
        return pa.StructArray.from_arrays(
            list(map(pa.array, key_fields)), ["pivot", "distance", "squared_norm"]
        )

    key = F.arrow_udf(
        assign_nearest_pivot, "pivot long, distance double, squared_norm double"
    )("vector")
    keyed_df = stage(
        vectors.select("id", "vector", key.alias("key")).select("id", "vector", "key.*")
    )
    pivot_stats = np.zeros((4, len(points)))
    agg_exprs = (
        F.min("distance"),
        F.max("distance"),
        F.max("squared_norm"),
        F.ceil(F.count("*") / cell_rows),
    )
    for pivot, *stats in keyed_df.groupBy("pivot").agg(*agg_exprs).collect():
        pivot_stats[:, pivot] = stats
    cells_per_pivot = pivot_stats[3].astype(np.int64)
    first_cell, cell_count = (
        F.lit(values)[F.col("pivot").cast("int")]
        for values in (sizes_to_offsets(cells_per_pivot), cells_per_pivot)
    )
    cell = first_cell + F.pmod(F.xxhash64("id"), cell_count)
    entries = keyed_df.select(cell.alias("cell"), "distance", "id", "vector")
    return PivotIndex(Pivots(points, *pivot_stats[:3], cells_per_pivot), entries)


def search_top_k(
    index: PivotIndex, queries: DataFrame, k: int, annulus_rows: int = ANNULUS_ROWS
) -> DataFrame:
    """Find the top ``k`` matches for each query by integer inner product, or all matches if there are fewer.

    Expects queries from ``quantise_embeddings``. Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.
    Ties are broken by the smaller id, and the indexed vector with the query's own id is excluded.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    pivots = index.pivots
    queries = queries.select(
        F.col("vec_id").alias("id"), _resize_vector(pivots.points.shape[1])
    )
    top_k_df = empty_table(queries.sparkSession, f"{_MATCH_SCHEMA}, rank int")

    def sort_pivots_by_distance(vector_batch: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            _pairwise_distances(
                list_array_to_matrix(vector_batch).astype(float), pivots.points
            )
            .argsort()
            .astype(np.int32)
        )

    with Workspace() as work:
        # Materialise the probe order so that floating-point rounding cannot change it between waves.
        queries = work.stage(
            queries.withColumn(
                "itinerary",
                F.arrow_udf(sort_pivots_by_distance, "array<int>")("vector"),
            )
        )
        wave = slice(0, 1)
        while wave.start < len(pivots.points):
            thresholds = top_k_df.filter(F.col("rank") == k).select(
                F.col("query_id").alias("id"), F.col("score").alias("floor")
            )
            wave_queries = queries.join(thresholds, "id", "left").withColumn(
                "floor", F.coalesce("floor", F.lit(_NO_SCORE))
            )
            probes = wave_queries.mapInArrow(
                partial(_route_queries, pivots=pivots, wave=wave), _PROBE_SCHEMA
            )
            partitioned_df = index.entries.unionByName(
                probes, allowMissingColumns=True
            ).repartition("cell")
            sorted_df = partitioned_df.sortWithinPartitions(
                "cell", F.asc_nulls_last("distance")
            )
            matches = sorted_df.mapInArrow(
                partial(_search_cells, k=k, annulus_rows=annulus_rows), _MATCH_SCHEMA
            )
            candidates = matches.unionByName(top_k_df.drop("rank"))
            top_k_df = work.stage(
                top_n_per_group(
                    candidates, ["query_id"], [Descending("score"), "vec_id"], k, "rank"
                )
            )
            wave = slice(wave.stop, wave.stop * WAVE_GROWTH)
        return stage(top_k_df.select("query_id", "rank", "vec_id", "score"))


class Cell:
    """A shard of one pivot's vectors, sorted by distance and split into annuli. ``scored`` counts computed scores."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        distances: np.ndarray,
        annulus_rows: int,
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._rows = annulus_rows
        self.scored = 0
        starts = np.arange(0, len(ids), annulus_rows)
        norms = _squared_norms(vectors.astype(float))
        self._extents = (
            distances[starts],
            np.maximum.reduceat(distances, starts),
            np.maximum.reduceat(norms, starts),
        )

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        pivot_distances: np.ndarray,
        thresholds: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Find each query's top ``k`` matches that score at or above its threshold.

        Returns an array with three rows: query indices, vector ids and scores. Annuli are scanned highest upper bound
        first until none can reach any query's threshold. A threshold rises once its query has ``k`` better scores.
        """
        bounds = _score_upper_bounds(
            _squared_norms(queries.astype(float)),
            pivot_distances[:, None],
            *self._extents,
        )
        thresholds = thresholds.copy()
        top_scores = np.full((len(queries), k), _NO_SCORE)
        candidates = [np.empty((3, 0), np.int64)]
        while (needs_scan := bounds >= thresholds[:, None]).any():
            annulus = np.where(needs_scan, bounds, -np.inf).max(axis=0).argmax()
            active = np.flatnonzero(needs_scan[:, annulus])
            annulus_slice = slice(annulus * self._rows, (annulus + 1) * self._rows)
            is_not_self = query_ids[active, None] != self._ids[annulus_slice]
            scores = np.where(
                is_not_self,
                _inner_products(queries[active], self._vectors[annulus_slice]),
                _NO_SCORE,
            )
            top_scores[active] = np.partition(
                np.hstack([top_scores[active], scores]), -k
            )[:, -k:]
            thresholds[active] = np.maximum(thresholds[active], top_scores[active, 0])
            rows, columns = np.nonzero(
                is_not_self & (scores >= thresholds[active, None])
            )
            candidates.append(
                np.stack(
                    [
                        active[rows],
                        self._ids[annulus_slice][columns],
                        scores[rows, columns],
                    ]
                )
            )
            bounds[:, annulus] = -np.inf
            self.scored += scores.size
        matches = np.hstack(candidates)
        matches = matches[:, matches[2] >= thresholds[matches[0]]]
        matches = matches[:, np.lexsort((matches[1], -matches[2], matches[0]))]
        return matches[
            :, np.arange(matches.shape[1]) - np.searchsorted(matches[0], matches[0]) < k
        ]


def _resize_vector(dimensions: int) -> Column:
    zeros = F.array_repeat(F.lit(0).cast("long"), dimensions - F.size("vector"))
    return F.slice(F.concat("vector", zeros), 1, dimensions).alias("vector")


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)


def _pairwise_distances(matrix: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.sqrt(
        np.maximum(
            _squared_norms(matrix)[:, None]
            - 2 * matrix @ points.T
            + _squared_norms(points),
            0,
        )
    )


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using much faster float64 arithmetic when no partial sum can lose precision."""
    if float(abs(queries).max()) * float(abs(vectors).max()) * queries.shape[1] < 2**53:
        return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)
    return queries @ vectors.T


def _score_upper_bounds(
    query_norms: np.ndarray,
    pivot_distances: np.ndarray,
    inner_radius: np.ndarray,
    outer_radius: np.ndarray,
    max_squared_norm: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on the score for each query and annulus, with a margin for distance rounding errors."""
    min_distance = np.maximum(
        np.maximum(pivot_distances - outer_radius, inner_radius - pivot_distances), 0
    )
    norm_sums = query_norms[:, None] + max_squared_norm
    return (norm_sums - min_distance**2) / 2 + 1e-5 * (
        norm_sums + pivot_distances**2 + outer_radius**2
    )


def _fit_k_means(
    sample: np.ndarray, num_clusters: int, num_iterations: int = 5
) -> np.ndarray:
    centroids = sample[
        np.sort(np.unique(sample, axis=0, return_index=True)[1])[:num_clusters]
    ]
    for _ in range(num_iterations):
        labels = _pairwise_distances(sample, centroids).argmin(axis=1)
        centroids = np.array(
            [sample[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centroids


def _iter_query_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _QUERY_BLOCK_SIZE)
        for batch in batches
        for start in range(0, batch.num_rows, _QUERY_BLOCK_SIZE)
    )


def _route_queries(
    batches: Iterable[pa.RecordBatch], pivots: Pivots, wave: slice
) -> Iterator[pa.RecordBatch]:
    """Route each query to the cells of this wave's pivots, pruning pivots that cannot reach its score threshold."""
    cell_offsets = sizes_to_offsets(pivots.cells)
    for queries in _iter_query_blocks(batches):
        matrix = list_array_to_matrix(queries["vector"]).astype(float)
        pivot_distances = _pairwise_distances(matrix, pivots.points)
        bounds = _score_upper_bounds(
            _squared_norms(matrix),
            pivot_distances,
            pivots.inner,
            pivots.outer,
            pivots.squared_norm,
        )
        in_wave = np.zeros(pivot_distances.shape, bool)
        np.put_along_axis(
            in_wave, list_array_to_matrix(queries["itinerary"])[:, wave], True, axis=1
        )
        query_idx, pivot_idx = np.nonzero(
            in_wave & (bounds >= queries["floor"].to_numpy()[:, None])
        )
        probe_offsets = sizes_to_offsets(pivots.cells[pivot_idx])
        for start in range(0, probe_offsets[-1], _PROBE_BATCH_SIZE):
            probe_idx = np.arange(
                start, min(start + _PROBE_BATCH_SIZE, probe_offsets[-1])
            )
            pair_idx = np.searchsorted(probe_offsets, probe_idx, "right") - 1
            query_columns = {
                name: queries[name].take(query_idx[pair_idx])
                for name in ("id", "vector", "floor")
            }
            cell_ids = (
                cell_offsets[pivot_idx[pair_idx]] + probe_idx - probe_offsets[pair_idx]
            )
            yield pa.record_batch(
                {
                    "cell": cell_ids,
                    **query_columns,
                    "to_pivot": pivot_distances[
                        query_idx[pair_idx], pivot_idx[pair_idx]
                    ],
                }
            )


def _split_batches_by_cell(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
    """Yield batch slices keyed by ``(cell_id, is_query)``, each holding either one cell's entries or its queries."""
    for batch in batches:
        group_keys = 2 * batch["cell"].to_numpy() + batch[
            "distance"
        ].is_null().to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.diff(group_keys, prepend=-1))
        for start, stop in zip(starts, [*starts[1:], len(group_keys)]):
            yield (group_keys[start] // 2, group_keys[start] % 2 == 1), batch[
                start:stop
            ]


def _search_cells(
    batches: Iterable[pa.RecordBatch], k: int, annulus_rows: int
) -> Iterator[pa.RecordBatch]:
    """Load one cell at a time and score its queries in blocks. Each cell's entries must precede its queries."""
    loaded_cell_id, entries = None, None
    for (cell_id, is_query), group in groupby(
        _split_batches_by_cell(batches), key=lambda item: item[0]
    ):
        cell_batches = (batch for _, batch in group)
        if not is_query:
            loaded_cell_id = cell_id
            entries = pa.Table.from_batches(list(cell_batches))
        elif cell_id == loaded_cell_id:
            vectors = list_array_to_matrix(entries["vector"])
            distances = entries["distance"].to_numpy()
            cell = Cell(entries["id"].to_numpy(), vectors, distances, annulus_rows)
            for block in _iter_query_blocks(cell_batches):
                query_ids, pivot_distances, thresholds = (
                    block[name].to_numpy() for name in ("id", "to_pivot", "floor")
                )
                query_idx, ids, scores = cell.search(
                    query_ids,
                    list_array_to_matrix(block["vector"]),
                    pivot_distances,
                    thresholds,
                    k,
                )
                yield pa.record_batch(
                    {"query_id": query_ids[query_idx], "vec_id": ids, "score": scores}
                )
