"""Tests for the predefined queries on the sample tables and for the corpus pipeline on synthetic data."""

from __future__ import annotations

import os
import random
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reelpulse.llm import queries
from reelpulse.sources.scratch import stage
from tests.llm.support import random_text, with_conflicting_columns
from tests.llm.test_simhash import (
    find_connected_components,
    compute_simhash,
    find_near_duplicate_pairs,
)
from tests.support import create_arrow_table, assert_same_rows, rows_of

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def write_tables(data_dir, documents: list[tuple], labels: list[tuple]) -> str:
    pq.write_table(
        create_arrow_table(documents, DOCUMENTS_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(
        create_arrow_table(labels, LABELS_SCHEMA), data_dir / "labels.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "statement", "table"),
    [
        (queries.repeated_words, queries.REPEATED_WORDS_SQL, "documents"),
        (queries.best_inner_products, queries.BEST_INNER_PRODUCTS_SQL, "embeddings"),
    ],
    ids=["repeated_words", "best_inner_products"],
)
def test_query_matches_reference_sql(spark, data_root, query, statement, table):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{data_root}/sf0.001/{table}.parquet'"
        )
        expected = connection.sql(statement).to_arrow_table()
    actual = query(spark, str(data_root / "sf0.001")).toArrow()
    assert expected.num_rows > 0
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, rows_of(expected))


def test_packed_pieces_match_reference_tokenizer_and_have_no_gaps(spark, data_root):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    expected = []
    for doc in pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pylist():
        ids = np.array(
            [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        for index, piece in enumerate(np.split(ids, range(2048, len(ids), 2048))):
            expected.append(
                (
                    doc["doc_id"],
                    index,
                    2048 * index,
                    len(piece),
                    zlib.crc32(piece.tobytes()),
                )
            )
    packed = queries.packed_pieces(spark, str(data_root / "sf0.001")).toArrow()
    assert_same_rows(
        packed.select(["doc_id", "piece", "start", "length", "ids_crc32"]), expected
    )

    pieces = packed.to_pandas().sort_values(["sequence_id", "offset"])
    end_offsets = pieces.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets == pieces.offset + pieces.length
    ).all() and end_offsets.max() <= 2048
    assert pieces.sequence_id.nunique() < pieces.length.sum() / 2048 + 2


def test_near_duplicate_groups_match_brute_force(spark, data_root):
    docs = pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pylist()
    fingerprints = {doc["doc_id"]: compute_simhash(doc["text"]) for doc in docs}
    components = find_connected_components(
        fingerprints.values(), find_near_duplicate_pairs(fingerprints.values())
    )
    min_doc_ids = {
        components[fingerprints[doc_id]]: doc_id
        for doc_id in sorted(fingerprints, reverse=True)
    }
    expected = [
        (doc_id, f"{value % 2**64:016x}", min_doc_ids[components[value]])
        for doc_id, value in fingerprints.items()
    ]
    assert len(min_doc_ids) < len(docs)
    assert_same_rows(
        queries.near_duplicate_groups(spark, str(data_root / "sf0.01")), expected
    )


def test_toxicity_is_accurate_on_held_out_set_without_label_leakage(
    spark, data_root, tmp_path
):
    labels = pq.read_table(data_root / "sf0.1" / "labels.parquet").to_pandas()
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2
    )
    flipped_labels = labels.assign(
        toxic=labels.toxic.where(~held_out, 1 - labels.toxic)
    )
    pq.write_table(pa.Table.from_pandas(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.1" / "documents.parquet"
    )

    scored = (
        queries.toxicity_scores(spark, str(tmp_path)).toPandas().merge(labels[held_out])
    )
    true_positives = (scored.predicted & scored.toxic).sum()
    assert (
        scored.held_out.all()
        and true_positives > 0.9 * scored.predicted.sum()
        and true_positives > 0.85 * scored.toxic.sum()
    )


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    rng = random.Random(1)
    texts = {
        doc_id: random_text(rng, 150, 5_000) + " nincompoop" * (doc_id % 10 == 9)
        for doc_id in range(300)
    }
    unique_text = random_text(rng, 200, 5_000)
    texts |= {
        300: texts[0],
        301: texts[1].upper(),
        302: f"{unique_text} {texts[2]}",
        303: None,
        304: "",
    }
    sources = ["hot", "hot", "hot", "hot", "cold", None]
    rows = [
        (doc_id, text, rng.choice(["en", None]), sources[doc_id % 6], len(text or ""))
        for doc_id, text in texts.items()
    ]
    data_dir = write_tables(
        tmp_path,
        [*rows, rows[5]],
        [(doc_id, 1, int(doc_id % 10 == 9)) for doc_id in range(200)],
    )

    docs, stage_outputs = (
        with_conflicting_columns(queries.read(spark, data_dir, "documents")),
        [],
    )
    for _, run_stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, stage(run_stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes
        stage_outputs.append({row.doc_id: row for row in docs.collect()})
    non_toxic, deduped, span_deduped, mixed = stage_outputs
    assert texts.keys() - non_toxic.keys() == set(range(9, 300, 10))
    assert non_toxic.keys() - deduped.keys() == {300, 301, 304}
    assert {
        doc_id: (row.text, row.n_chars)
        for doc_id, row in span_deduped.items()
        if row != deduped[doc_id]
    } == {302: (unique_text, len(unique_text))}
    hot_shares = [
        sum(row.source == "hot" for row in rows.values()) / len(rows)
        for rows in (span_deduped, mixed)
    ]
    assert (
        span_deduped.keys() == deduped.keys() > mixed.keys()
        and hot_shares[1] < hot_shares[0] - 0.03
    )
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    assert {row.doc_id for row in packed} == mixed.keys()
    assert all(
        len(row.ids) == 4 * row.length and zlib.crc32(row.ids) == row.ids_crc32
        for row in packed
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert rows_of(corpus_pipeline.run(spark, write_tables(tmp_path, [], []))) == []


def test_interrupted_build_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path, [(doc_id, "text", "en", "web", 4) for doc_id in range(6)], []
    )
    output_dir = str(tmp_path / "output")
    started_stages = []

    def make_filter_stage(condition: str):
        def run_stage(spark, docs, data_dir):
            started_stages.append(condition)
            return docs.where(condition)

        return run_stage

    failing_condition = "assert_true(doc_id < 4, 'broke down') IS NULL"
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [
            ("first", make_filter_stage("doc_id > 1")),
            ("second", make_filter_stage(failing_condition)),
        ],
    )
    with pytest.raises(Exception, match="broke down"):
        corpus_pipeline.build(spark, data_dir, output_dir)
    corpus_pipeline.STAGES[1] = ("second", make_filter_stage("doc_id < 4"))
    results = corpus_pipeline.build(spark, data_dir, output_dir)
    assert (
        started_stages == ["doc_id > 1", failing_condition, "doc_id < 4"]
        and results["first"].count() == 4
    )
    assert_same_rows(results["second"].select("doc_id"), [(2,), (3,)])
    with pytest.raises(ValueError, match="holds the results of"):
        corpus_pipeline.build(spark, str(tmp_path / "other"), output_dir)
