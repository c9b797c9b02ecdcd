"""Test WARC files against a simple reference parser, and the fixity audit against simulated corruption."""

from __future__ import annotations

import gzip
import random
import re
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reelpulse.llm import warc
from reelpulse.llm.fixity import MerkleTree, audit, iter_mismatched_nodes
from reelpulse.session import setting
from tests.llm.support import create_documents_df, random_text
from tests.support import assert_same_rows, rows_of

PAGES_SCHEMA = "page_id bigint, url string, html string"
RANGES = (2_000, 16_000)


def write(spark, pages: list[tuple], folder: Path, **options) -> None:
    record = warc.build_response_record(
        F.col("page_id"), F.col("url"), F.col("html"), "2025-03-01T00:00:00Z"
    )
    columns = {
        "archive": F.expr("page_id div 100"),
        "position": F.col("page_id"),
        "record": record,
    }
    warc.write_archives(
        create_documents_df(spark, pages, PAGES_SCHEMA).withColumns(columns),
        str(folder),
        **options,
    )


def prepare_archive_for_corruption(folder: Path, archive_id: int) -> Path:
    """Delete the archive's checksum files so Hadoop can still read it after corruption, and return its data file path."""
    for checksum_file in folder.glob(f"archive={archive_id}/.*.crc"):
        checksum_file.unlink()
    return next(folder.glob(f"archive={archive_id}/part-*"))


def parse_records(content: bytes) -> list[tuple[int, int, str, bytes]]:
    """Return each record's offset, length, target URI and payload, using ``Content-Length`` to find record boundaries."""
    records, offset = [], 0
    while offset < len(content):
        block_start = content.index(b"\r\n\r\n", offset) + 4
        headers = dict(
            re.findall(r"\r\n([\w-]+): ([^\r]*)", content[offset:block_start].decode())
        )
        block_end = block_start + int(headers["Content-Length"])
        assert (
            content.startswith(b"WARC/1.1\r\n", offset)
            and content[block_end : block_end + 4] == b"\r\n\r\n"
        )
        records.append(
            (
                offset,
                block_end + 4 - offset,
                headers["WARC-Target-URI"],
                content[block_start:block_end].partition(b"\r\n\r\n")[2],
            )
        )
        offset = block_end + 4
    return records


def build_merkle_tree(spark, folder: Path) -> MerkleTree:
    return MerkleTree.build(
        warc.index_records(spark, str(folder)), f"{folder}-tree", RANGES
    )


@pytest.fixture(scope="module")
def sound(spark, tmp_path_factory) -> tuple[Path, MerkleTree]:
    rng = random.Random(1)
    folder = tmp_path_factory.mktemp("collection") / "sound"
    write(
        spark,
        [(page_id, f"u{page_id}", random_text(rng, 40)) for page_id in range(400)],
        folder,
    )
    return folder, MerkleTree.load(spark, build_merkle_tree(spark, folder).folder)


@pytest.mark.parametrize("compressed", [False, True])
def test_pages_round_trip_and_are_indexed_across_splits(spark, tmp_path, compressed):
    pages = [
        (0, None, None),
        (1, "a\r\nb", ""),
        (2, "ü", "温\r\n\r\n"),
        (3, "long", "x" * 200_000),
        *[(4, "twice", "t")] * 2,
    ]
    pages += [(page_id, f"u{page_id}", "y" * page_id) for page_id in range(5, 100)]
    write(spark, pages, tmp_path / "out", gzip=compressed)
    content = prepare_archive_for_corruption(tmp_path / "out", 0).read_bytes()
    records = parse_records(gzip.decompress(content) if compressed else content)
    assert [payload.decode() for *_, payload in records] == [
        html or "" for *_, html in pages
    ]
    assert [target_uri for _, _, target_uri, _ in records[:3]] == [
        "about:blank",
        "a%0D%0Ab",
        "ü",
    ]
    with setting(spark, "spark.sql.files.maxPartitionBytes", "20000"):
        index = warc.index_records(spark, str(tmp_path / "out"))
    assert_same_rows(
        index.select("offset", "length", "target_uri"),
        [record[:3] for record in records],
    )


def test_audit_stops_early_when_roots_match(spark, sound):
    assert [level.count() for level in iter_mismatched_nodes(sound[1], sound[1])] == [0]
    assert rows_of(audit(sound[1], sound[1])) == []


def test_audit_locates_bit_flip_along_single_branch(spark, sound, tmp_path):
    file = prepare_archive_for_corruption(
        shutil.copytree(sound[0], tmp_path / "replica"), 2
    )
    content = bytearray(file.read_bytes())
    offset, length, *_ = parse_records(bytes(content))[57]
    content[offset + length - 9] ^= 0x80
    file.write_bytes(content)
    replica_tree = build_merkle_tree(spark, tmp_path / "replica")
    expected_branch = [
        [("2", 0)],
        [("2", offset // 16_000 * 16_000)],
        [("2", offset // 2_000 * 2_000)],
    ]
    assert (
        list(map(rows_of, iter_mismatched_nodes(sound[1], replica_tree)))
        == expected_branch
    )
    findings = audit(sound[1], replica_tree).select(
        "target_uri", "finding", "replica_offset", "replica_length"
    )
    assert rows_of(findings) == [("u257", "altered", offset, length)]


def test_audit_detects_missing_added_truncated_and_moved_records_and_missing_file(
    spark, sound, tmp_path
):
    folder = shutil.copytree(sound[0], tmp_path / "replica")
    files = [
        prepare_archive_for_corruption(folder, archive_id) for archive_id in range(4)
    ]
    contents = [file.read_bytes() for file in files]
    offsets = [
        [offset for offset, *_ in parse_records(content)] for content in contents
    ]
    files[0].write_bytes(contents[0][: offsets[0][97]] + contents[0][offsets[0][98] :])
    files[1].write_bytes(contents[1] + contents[1][: offsets[1][1]])
    files[2].write_bytes(contents[2][:-1])
    files[3].unlink()
    expected = [
        ("u97", "missing"),
        ("u98", "moved"),
        ("u100", "unexpected"),
        ("u299", "altered"),
    ]
    expected += [(f"u{page_id}", "missing") for page_id in range(300, 400)]
    assert_same_rows(
        audit(sound[1], build_merkle_tree(spark, folder)).select(
            "target_uri", "finding"
        ),
        expected,
    )


def test_audit_classifies_missing_first_record_and_trailing_version_line(
    spark, sound, tmp_path
):
    folder = shutil.copytree(sound[0], tmp_path / "replica")
    first_file = prepare_archive_for_corruption(folder, 0)
    second_file = prepare_archive_for_corruption(folder, 1)
    first_file.write_bytes(
        first_file.read_bytes()[parse_records(first_file.read_bytes())[1][0] :]
    )
    second_file.write_bytes(second_file.read_bytes() + warc.RECORD_START.encode())
    findings = audit(sound[1], build_merkle_tree(spark, folder))
    expected = [("u0", "missing", 1), ("u1", "moved", 99), ("u199", "altered", 1)]
    assert_same_rows(findings.select("target_uri", "finding", "records"), expected)
    assert (
        findings.filter("finding = 'moved'").first().replica_length
        == first_file.stat().st_size
    )


def test_audit_accepts_empty_collections_and_rejects_mismatched_ranges(
    spark, sound, tmp_path
):
    write(spark, [], tmp_path / "empty")
    empty_tree = build_merkle_tree(spark, tmp_path / "empty")
    assert rows_of(audit(empty_tree, empty_tree)) == []
    with pytest.raises(ValueError, match="different ranges"):
        audit(sound[1], MerkleTree(spark, empty_tree.folder, (5,)))
