"""Bin-pack document pieces into training sequences and report a lower bound on the sequence count.

Pieces are hashed into partitions of bounded size, and each partition is packed by best-fit decreasing. A partition
whose sequence count equals its lower bound is optimal and left unchanged. The others are paired up, and each pair's
underfilled sequences are repacked together. Packing uses only lengths; the full rows are shuffled once, at the end.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.batches import sizes_to_offsets
from reelpulse.llm.bins import best_fit_decreasing, compute_lower_bound
from reelpulse.llm.tokens import SEQUENCE_LENGTH
from reelpulse.operators.ordered import with_window_columns, row_number
from reelpulse.sources.scratch import Workspace, stage

PIECES_PER_PARTITION = 50_000
REPACK_ROUNDS = 3

_ITEM_COLUMNS = ["piece_id", "ticket", "length"]
_PLACEMENT_SCHEMA = (
    "piece_id long, ticket long, length long, partition long, bin long, offset long, "
    "partition_sequences long, partition_bound long"
)
_OUTPUT_COLUMNS = (
    "sequence_id",
    "offset",
    "partition",
    "partition_sequences",
    "partition_bound",
)


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    partition_pieces: int = PIECES_PER_PARTITION,
    rounds: int = REPACK_ROUNDS,
) -> DataFrame:
    """Assign each row (``doc_id``, ``piece``, ``length``) to a sequence of at most ``capacity`` tokens.

    Adds or replaces ``sequence_id``, ``offset`` (contiguous from 0), ``partition``, ``partition_sequences`` (the
    partition's sequence count) and ``partition_bound`` (a lower bound on that count). Partitions above their lower
    bound are repacked in pairs for at most ``rounds`` rounds. Repacking never increases the total sequence count.

    Duplicate rows are packed separately, and a null length counts as 0. Raises ``ValueError`` if any length is outside
    [0, ``capacity``].
    """
    staged = stage(
        pieces.select(
            F.struct("*").alias("row"),
            F.monotonically_increasing_id().alias("piece_id"),
        )
    )
    length = F.coalesce(F.col("row.length").cast("long"), F.lit(0))
    num_pieces, num_invalid = staged.agg(
        F.count("*"), F.count_if(~length.between(0, capacity))
    ).first()
    if num_invalid:
        raise ValueError(f"{num_invalid} pieces have a length outside 0 to {capacity}")

    items = staged.select(
        "piece_id",
        F.xxhash64("row.doc_id", "row.piece").alias("ticket"),
        length.alias("length"),
    )
    partitioned = _assign_unique_shuffle_keys(items).withColumn(
        "partition", F.pmod("ticket", F.lit(num_pieces // partition_pieces + 1))
    )
    with Workspace() as workspace:
        packed = workspace.stage(
            _apply_per_group(partitioned, "partition", _pack_partition, capacity)
        )
        repacked = _repack_partitions(packed, capacity, rounds, workspace)
        with_sequence_ids = repacked.withColumn(
            "sequence_id", F.shiftleft("partition", 32) + F.col("bin")
        )
        placements = stage(with_sequence_ids.select("piece_id", *_OUTPUT_COLUMNS))
    passthrough_columns = [
        F.col("row")[name].alias(name)
        for name in pieces.columns
        if name.lower() not in _OUTPUT_COLUMNS
    ]
    return staged.join(placements, "piece_id").select(
        *passthrough_columns, *_OUTPUT_COLUMNS
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build training sequences from the packed output of ``tokenize_and_split``.

    Returns ``sequence_id``, ``length``, the concatenated token ``ids``, and ``pieces``: each piece's ``offset``,
    ``length``, ``doc_id`` and ``piece``, which define the attention mask boundaries.
    """
    entry = F.struct(
        "offset", "ids", F.struct("offset", "length", "doc_id", "piece").alias("origin")
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.sort_array(F.collect_list(entry)).alias("entries"),
    )
    ids = F.aggregate(
        "entries.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        "length",
        ids.alias("ids"),
        F.col("entries.origin").alias("pieces"),
    )


def _assign_unique_shuffle_keys(items: DataFrame) -> DataFrame:
    """Rehash duplicate shuffle keys (``ticket``, a hash of ``doc_id`` and ``piece``) to avoid partition skew."""
    duplicate_keys = items.groupBy("ticket").count().filter(F.col("count") > 1)
    shuffle_key = F.when(F.isnull("count"), F.col("ticket")).otherwise(
        F.xxhash64("piece_id")
    )
    return items.join(duplicate_keys, "ticket", "left").select(
        "piece_id", shuffle_key.alias("ticket"), "length"
    )


def _repack_partitions(
    placements: DataFrame, capacity: int, rounds: int, workspace: Workspace
) -> DataFrame:
    """Pair partitions above their lower bound in hash order and repack each pair, for up to ``rounds`` rounds."""
    if rounds == 0:
        return placements
    has_gap = F.col("partition_sequences") > F.col("partition_bound")
    candidates = workspace.stage(
        placements.filter(has_gap).select("partition").distinct()
    )
    if candidates.count() < 2:
        return placements
    hashed = candidates.withColumn("draw", F.xxhash64("partition", F.lit(rounds)))
    ranked = with_window_columns(
        hashed, [], ["draw", "partition"], {"seat": row_number()}
    )
    paired = placements.filter(has_gap).join(
        ranked.select("partition", F.ceil(F.col("seat") / 2).alias("pair")), "partition"
    )
    repacked = workspace.stage(
        _apply_per_group(paired, "pair", _repack_partition_pair, capacity)
    )
    return placements.filter(~has_gap).unionByName(
        _repack_partitions(repacked, capacity, rounds - 1, workspace)
    )


def _apply_per_group(
    items: DataFrame,
    key: str,
    pack_fn: Callable[[pa.Table, int], pa.Table],
    capacity: int,
) -> DataFrame:
    return items.groupBy(key).applyInArrow(
        lambda group: pack_fn(group.sort_by("ticket"), capacity), _PLACEMENT_SCHEMA
    )


def _pack_partition(items: pa.Table, capacity: int) -> pa.Table:
    bins = best_fit_decreasing(items["length"].to_numpy(), capacity)
    return _build_placement_table(items, bins, items["partition"][0].as_py(), capacity)


def _repack_partition_pair(items: pa.Table, capacity: int) -> pa.Table:
    """Repack the underfilled bins of two partitions together, then redistribute all bins between them.

    One partition gets the fuller half, so it is likely to reach its lower bound. Free space is concentrated in the
    other, where it may add up to a whole bin in the next round.
    """
    lengths = items["length"].to_numpy()
    partitions, partition_indices = np.unique(
        items["partition"].to_numpy(), return_inverse=True
    )
    bins = 2 * items["bin"].to_numpy() + partition_indices
    underfilled = np.bincount(bins, lengths)[bins] < capacity
    repacked = best_fit_decreasing(lengths[underfilled], capacity)
    if len(np.unique(repacked)) <= len(np.unique(bins[underfilled])):
        bins[underfilled] = bins.max() + 1 + repacked

    fullest_first = np.argsort(-np.bincount(bins, lengths), kind="stable")
    pieces_before = np.empty(len(fullest_first), np.int64)
    pieces_before[fullest_first] = sizes_to_offsets(np.bincount(bins)[fullest_first])[
        :-1
    ]
    partition_indices = pieces_before[bins] * len(partitions) // len(bins)
    splits = [
        (partition_indices == i, partition) for i, partition in enumerate(partitions)
    ]
    return pa.concat_tables(
        [
            _build_placement_table(
                items.filter(mask), bins[mask], partition_id, capacity
            )
            for mask, partition_id in splits
        ]
    )


def _build_placement_table(
    items: pa.Table, bins: np.ndarray, partition: int, capacity: int
) -> pa.Table:
    """Build one partition's placements, longest item first in each bin, with its sequence count and lower bound."""
    lengths = items["length"].to_numpy()
    used_bins, bins = np.unique(bins, return_inverse=True)
    order = np.lexsort((-lengths, bins))
    bins = bins[order]
    offsets = sizes_to_offsets(lengths[order])[:-1]
    placements = {
        "partition": np.full(len(bins), partition),
        "bin": bins,
        "offset": offsets - offsets[np.searchsorted(bins, bins)],
        "partition_sequences": np.full(len(bins), len(used_bins)),
        "partition_bound": np.full(len(bins), compute_lower_bound(lengths, capacity)),
    }
    return pa.table(
        {name: items[name].take(order) for name in _ITEM_COLUMNS} | placements
    )
