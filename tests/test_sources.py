"""Test snapshot tables, scratch storage and incremental loads."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.instants import utc_date
from reelpulse.session import setting
from reelpulse.sources import snapshots
from reelpulse.sources.csv_files import read_csv
from reelpulse.sources.loads import split_into_loads
from reelpulse.sources.scratch import Workspace, get_checkpoint_folder, stage
from reelpulse.sources.snapshots import SnapshotTable
from reelpulse.sources.tables import ensure_parallelism
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    timestamp_at,
    create_df,
    rows_of,
)

SECONDS_PER_DAY = 86_400


def create_timestamps_df(spark, *day_offsets: float) -> DataFrame:
    return create_df(
        spark,
        [(timestamp_at(offset * SECONDS_PER_DAY),) for offset in day_offsets],
        "moment timestamp",
    )


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), DataFrame.distinct, utc_date("moment"))
    table.merge(create_timestamps_df(spark, 0, 0, 1), load=1, first=True)
    files_before = table.read(["2025-03-01"]).inputFiles()
    assert table.merge(create_timestamps_df(spark, 1, 1.5), load=2) == ["2025-03-02"]

    reopened = SnapshotTable(spark, str(tmp_path))
    assert reopened.read(["2025-03-01"]).inputFiles() == files_before
    assert reopened.progress == {"load": 2, "first": True}
    assert_same_rows(reopened.read(), rows_of(create_timestamps_df(spark, 0, 1, 1.5)))


def test_small_merges_into_large_table_are_visible_before_compaction(spark, tmp_path):
    def sum_copies(df: DataFrame) -> DataFrame:
        return df.groupBy("id").agg(F.sum("copies").alias("copies"))

    def merge_and_read(num_rows: int) -> DataFrame:
        SnapshotTable(spark, str(tmp_path), sum_copies).merge(
            spark.range(num_rows).withColumn("copies", F.lit(1))
        )
        return SnapshotTable(spark, str(tmp_path), sum_copies).read()

    base_files = set(merge_and_read(50_000).inputFiles())
    for _ in range(3):
        merged_df = merge_and_read(2)
    assert len(set(merged_df.inputFiles()) - base_files) == 1 and base_files < set(
        merged_df.inputFiles()
    )
    assert_same_rows(merged_df.groupBy("copies").count(), [(1, 49_998), (4, 2)])
    with pytest.raises(ValueError, match="own reader"):
        SnapshotTable(spark, str(tmp_path)).read()

    assert base_files.isdisjoint(merge_and_read(20_000).inputFiles())
    compacted_df = SnapshotTable(spark, str(tmp_path)).read()
    assert_same_rows(
        compacted_df.groupBy("copies").count(), [(1, 30_000), (2, 19_998), (5, 2)]
    )


def test_failed_update_leaves_table_unchanged(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(spark.range(3), load=1)
    with pytest.raises(Exception, match="midway"):
        table.replace(
            spark.range(9).select(
                F.when(F.col("id") < 8, 0).otherwise(F.raise_error("midway"))
            ),
            load=2,
        )
    reopened = SnapshotTable(spark, str(tmp_path))
    assert reopened.progress == {"load": 1}
    assert_same_rows(reopened.read(), [(0,), (1,), (2,)])


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer, second_writer = (
        SnapshotTable(spark, str(tmp_path)) for _ in range(2)
    )
    with pytest.raises(FileNotFoundError):
        first_writer.read()
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace(spark.range(5))
    assert SnapshotTable(spark, str(tmp_path)).read().count() == 1


def test_writer_removes_only_its_own_expired_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(snapshots, "KEPT_VERSIONS", 2)
    SnapshotTable(spark, str(tmp_path)).replace(spark.range(1))
    table = SnapshotTable(spark, str(tmp_path))
    for num_rows in range(2, 6):
        table.replace(spark.range(num_rows))
    assert sorted(folder.name[:2] for folder in tmp_path.glob("v*")) == [
        "v1",
        "v4",
        "v5",
    ]
    assert sorted(int(file.stem) for file in tmp_path.glob("_versions/*.json")) == [
        1,
        4,
        5,
    ]
    assert table.read().count() == 5
    assert table.unused_folders() == [str(folder) for folder in tmp_path.glob("v1-*")]


def test_staged_tables_are_written_to_session_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_folder(spark).removeprefix("file:")
    assert all(checkpoint_dir in file for file in stage(spark.range(3)).inputFiles())


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_loads_contain_every_row_once_and_split_on_day_boundaries(spark):
    archive_df = create_timestamps_df(spark, *[i / 4 for i in range(24)])
    loads = [
        sorted(rows_of(load))
        for load in split_into_loads(archive_df, "moment", 3, grain=SECONDS_PER_DAY)
    ]
    assert [row for load in loads for row in load] == rows_of(archive_df)
    assert all(load and len(load) % 4 == 0 for load in loads)


def test_scan_is_repartitioned_only_when_few_splits_have_rows(spark, tmp_path):
    arrow_table = create_arrow_table(
        [(number,) for number in range(100_000)], "number bigint"
    )
    for row_groups, should_repartition in (1, True), (20, False):
        pq.write_table(
            arrow_table,
            tmp_path / f"{row_groups}.parquet",
            row_group_size=100_000 // row_groups,
        )
        with setting(spark, "spark.sql.files.openCostInBytes", "1"):
            df = spark.read.parquet(str(tmp_path / f"{row_groups}.parquet"))
            assert (ensure_parallelism(df) is not df) == should_repartition


def test_workspace_removes_only_its_own_tables(spark):
    def files_exist(files: list[str]) -> bool:
        return all(Path(file.removeprefix("file:")).exists() for file in files)

    external_df = stage(spark.range(3))
    with Workspace() as workspace:
        first_df = workspace.stage(external_df)
        second_df = workspace.stage(external_df)
        files = [df.inputFiles() for df in (external_df, first_df, second_df)]
        workspace.free(external_df, first_df)
        assert list(map(files_exist, files)) == [True, False, True]
    assert list(map(files_exist, files)) == [True, False, False]


def test_csv_parsing_is_independent_of_file_size(spark, tmp_path):
    results = []
    for padding in (0, 50_000):
        file = tmp_path / f"{padding}.csv"
        file.write_bytes(b"x,y\r\n" + b"a,b\r\n" * padding + b'last,"c\r\nd"')
        with setting(spark, "spark.sql.files.maxPartitionBytes", "16k"):
            results.append(rows_of(read_csv(spark, str(file)).filter("x = 'last'")))
    assert results[0] == results[1] and len(results[0]) == 1
