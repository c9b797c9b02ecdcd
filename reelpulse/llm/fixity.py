"""Audit the replicas of a WARC collection with Merkle trees.

The leaves of an archive's tree are its records. Each leaf's parent covers a fixed byte range and hashes, in order, the
records that start in it; each higher node does the same for several ranges, up to one root per archive. Two replicas
are compared from the roots down, descending only into nodes that differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelpulse.llm.warc import INDEX_SCHEMA
from reelpulse.sources.files import SharedPath
from reelpulse.sources.scratch import shuffle_cleanup, stage

# Bytes covered by a node at each level between the records and the root. Each size must divide the next.
RANGE_BYTES = (1 << 16, 1 << 21, 1 << 26)

_NODE_SCHEMA = "archive string, offset long, length long, digest binary"
_SIDES = ("trusted", "replica")


@dataclass(frozen=True)
class MerkleTree:
    """Persisted Merkle trees for all archives of one replica. Comparing them does not require access to the replica."""

    spark: SparkSession
    folder: str
    range_bytes: tuple[int, ...]

    @classmethod
    def build(
        cls, records: DataFrame, folder: str, range_bytes: tuple[int, ...] = RANGE_BYTES
    ) -> MerkleTree:
        """Build trees from the output of ``index_records`` and write them level by level to a new folder."""
        if any(
            size < 1 or parent_size % size
            for size, parent_size in zip(range_bytes, (*range_bytes[1:], 0))
        ):
            raise ValueError("every range must be positive and divide the next")
        tree = cls(records.sparkSession, folder, tuple(range_bytes))
        children = F.sort_array(F.collect_list(F.struct("offset", "length", "digest")))
        entries = F.transform(
            children,
            lambda child: F.concat_ws(
                ":", child.offset, child.length, F.hex(child.digest)
            ),
        )
        aggs = F.sum("length").alias("length"), F.unhex(
            F.sha2(F.array_join(entries, ","), 256)
        ).alias("digest")
        with shuffle_cleanup(tree.spark):
            records.select(
                *[field.split()[0] for field in INDEX_SCHEMA.split(",")]
            ).write.parquet(f"{folder}/level-0")
            for level in range(tree.height):
                parents = (
                    tree.nodes(level)
                    .groupBy("archive", tree.parent_offset(level).alias("parent"))
                    .agg(*aggs)
                )
                parents.withColumnRenamed("parent", "offset").write.parquet(
                    f"{folder}/level-{level + 1}"
                )
        SharedPath(tree.spark, f"{folder}/ranges").publish_text(
            " ".join(map(str, range_bytes))
        )
        return tree

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> MerkleTree:
        """Load the trees written by ``build``. Fails if the build did not complete."""
        return cls(
            spark,
            folder,
            tuple(map(int, SharedPath(spark, f"{folder}/ranges").read_text().split())),
        )

    @property
    def height(self) -> int:
        """The level of the roots. The records are level 0."""
        return len(self.range_bytes) + 1

    def nodes(self, level: int) -> DataFrame:
        """Read the ``archive``, start ``offset``, ``length`` and ``digest`` of every node at ``level``."""
        return self.spark.read.schema(_NODE_SCHEMA if level else INDEX_SCHEMA).parquet(
            f"{self.folder}/level-{level}"
        )

    def parent_offset(self, level: int) -> Column:
        """Return the parent's start offset for a node at ``level``."""
        if level == len(self.range_bytes):
            return F.lit(0).cast("long")
        return F.col("offset") - F.col("offset") % self.range_bytes[level]

    def children(self, level: int, parents: DataFrame) -> DataFrame:
        """Return the nodes at ``level`` whose parent is in ``parents``."""
        nodes = self.nodes(level).withColumn("parent", self.parent_offset(level))
        parent_keys = parents.withColumnRenamed("offset", "parent")
        return nodes.join(parent_keys, ["archive", "parent"], "left_semi").drop(
            "parent"
        )


def iter_mismatched_nodes(
    trusted: MerkleTree, replica: MerkleTree
) -> Iterator[DataFrame]:
    """Yield the ``archive`` and ``offset`` of nodes that differ or exist on only one side, one level at a time.

    Traversal starts at the roots and stops one level above the records, or immediately if all roots match.
    """
    if trusted.range_bytes != replica.range_bytes:
        raise ValueError("trees with different ranges cannot be compared")
    trusted_df = trusted.nodes(trusted.height)
    replica_df = replica.nodes(replica.height)
    for level in reversed(range(trusted.height)):
        grouped = (
            trusted_df.unionByName(replica_df)
            .groupBy("archive", "offset")
            .agg(F.collect_list("digest").alias("digests"))
        )
        mismatched = stage(
            grouped.filter(~F.get("digests", 0).eqNullSafe(F.get("digests", 1))).drop(
                "digests"
            )
        )
        yield mismatched
        if mismatched.isEmpty():
            return
        trusted_df = trusted.children(level, mismatched)
        replica_df = replica.children(level, mismatched)


def audit(trusted: MerkleTree, replica: MerkleTree) -> DataFrame:
    """Report records whose bytes or offsets differ between the trusted copy and the replica.

    Returns ``archive``, ``record_id``, ``target_uri``, the ``finding``, each side's ``offset``, ``length`` and
    ``sha256``, and the number of ``records``. A record is ``altered``, ``missing`` from the replica, ``unexpected`` in
    the replica, or intact but ``moved``. A single lost byte shifts all later records, so records that moved together
    are merged into one finding, reported under the first record with their total length. Records are matched by id,
    falling back to file order for duplicate or unreadable ids.
    """
    *_, mismatched_ranges = iter_mismatched_nodes(trusted, replica)
    trusted_df = trusted.children(0, mismatched_ranges)
    replica_df = replica.children(0, mismatched_ranges)
    joined = _find_unmatched_records(trusted_df, replica_df, "trusted").join(
        _find_unmatched_records(replica_df, trusted_df, "replica"), "identity", "full"
    )
    finding = (
        F.when(F.isnull("replica"), "missing")
        .when(F.isnull("trusted"), "unexpected")
        .when(
            F.expr(
                "trusted.sha256 = replica.sha256 AND trusted.length = replica.length"
            ),
            "moved",
        )
        .otherwise("altered")
    )
    side_fields = [
        (side, name) for side in _SIDES for name in ("offset", "length", "sha256")
    ]
    findings = joined.select(
        "identity.archive",
        "identity.record_id",
        F.coalesce("trusted.target_uri", "replica.target_uri").alias("target_uri"),
        finding.alias("finding"),
        *[F.col(side)[name].alias(f"{side}_{name}") for side, name in side_fields],
    )
    return _merge_adjacent_moves(findings)


def _find_unmatched_records(
    records: DataFrame, other_records: DataFrame, side: str
) -> DataFrame:
    unmatched = records.join(
        other_records, ["archive", "offset", "length", "digest"], "left_anti"
    )
    occurrence = (
        F.row_number()
        .over(Window.partitionBy("archive", "record_id").orderBy("offset"))
        .alias("repeat")
    )
    details = F.struct(
        "target_uri", "offset", "length", F.lower(F.hex("digest")).alias("sha256")
    )
    return unmatched.select(
        F.struct("archive", "record_id", occurrence).alias("identity"),
        details.alias(side),
    )


def _merge_adjacent_moves(findings: DataFrame) -> DataFrame:
    """Merge each run of moved records that is contiguous on both sides into a single finding."""
    is_moved = F.col("finding") == "moved"
    offset_window = Window.partitionBy("archive").orderBy("trusted_offset")
    prior_moved_bytes = F.sum(F.when(is_moved, F.col("trusted_length"))).over(
        offset_window
    ) - F.col("trusted_length")
    run_keys = [
        F.col(f"{side}_offset") - F.when(is_moved, prior_moved_bytes).otherwise(0)
        for side in _SIDES
    ]
    run_window = Window.partitionBy("archive", "finding", "origins")
    run_cols = {
        f"{side}_length": F.sum(f"{side}_length").over(run_window) for side in _SIDES
    }
    run_cols |= {
        "records": F.count("*").over(run_window),
        "place": F.row_number().over(run_window.orderBy("trusted_offset")),
    }
    ranked = findings.withColumn("origins", F.array(*run_keys)).withColumns(run_cols)
    return ranked.filter(F.col("place") == 1).drop("origins", "place")
