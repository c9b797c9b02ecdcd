"""Cross-document substring deduplication by iteratively doubling the window length.

A window of words can be a duplicate only if the shorter windows inside it are. Short windows are compared first, and
only those shared with another document are extended to twice their length, until the target length is reached or no
candidates remain. Each level passes only the remaining candidate passages to the next.

A longer window is extended from its seed, or minimiser: the sub-window with the smallest hash. Equal windows have equal
seeds, so no duplicate is missed, and adjacent windows usually share a seed, so few are shuffled. All full-length
windows are compared by 128-bit hash, so a collision at an earlier level can only add a candidate. Similar passages are
co-located, so most copies of a window are handled in one task and only the earliest has to be shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.batches import (
    to_utf8_bytes,
    to_list_array,
    to_string_array,
    iter_chunk_slices,
    iter_text_chunks,
)
from reelpulse.llm.rows import document_key, to_keyed_rows
from reelpulse.llm.words import TokenizedTexts, splitmix64
from reelpulse.operators.joins import join_lookup
from reelpulse.sources.scratch import Workspace, stage

MIN_WORDS = 50
MIN_WINDOW_WORDS = 12

# A passage is a substring of the document with this id and digest, beginning at word ``start``. Windows reference it by
# its text hash, ``passage``. Heavily overlapping passages are likely to share ``least_name``, the minimum window hash.
_PASSAGE_SCHEMA = "doc_id long, digest long, start long, text string, least_name long"
_SEED_SCHEMA = "doc_id long, passage long, position int, name long"
# The windows from ``position`` to ``last``: either a single window with its hashes (``name`` and ``second_name``), or a
# run of known duplicates with null hashes.
_WINDOW_SCHEMA = (
    "doc_id long, passage long, position int, last int, name long, second_name long"
)
_HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def compute_window_lengths(
    min_words: int, shortest: int = MIN_WINDOW_WORDS
) -> list[int]:
    """Return ascending window lengths by halving ``min_words`` (rounding up) without going below ``shortest``."""
    if min(min_words, shortest) < 2:
        raise ValueError("a window needs at least two words")
    half = (min_words + 1) // 2
    return (
        [*compute_window_lengths(half, shortest), min_words]
        if half >= shortest
        else [min_words]
    )


def find_duplicate_spans(
    docs: DataFrame, min_words: int = MIN_WORDS, shortest: int = MIN_WINDOW_WORDS
) -> DataFrame:
    """Find spans covered by windows of ``min_words`` words that also occur in a document with a smaller ``doc_id``.

    Returns the ``key`` (see ``document_key``) of each affected document and its ``spans``: sorted, disjoint ranges of
    word indices with ``start`` (0-based) and ``end`` (exclusive). Words are split on ASCII whitespace and compared
    exactly. Duplicates within a document, or between rows with the same id, are ignored. Rows with a null id are
    excluded.
    """
    passages = docs.select(document_key(), "text").select(
        "key.*", F.lit(0).cast("long").alias("start"), "text"
    )
    passages = passages.filter(F.col("doc_id").isNotNull()).withColumn(
        "passage", F.xxhash64("text")
    )
    with Workspace() as work:
        for length, longer in pairwise(compute_window_lengths(min_words, shortest)):
            shared_seeds = _repeated_seeds(passages, length, longer, work)
            extend_seeds = partial(
                _extend_seeds, length=length, longer=longer, min_words=min_words
            )
            extended_df = passages.join(shared_seeds, ["doc_id", "passage"]).mapInArrow(
                extend_seeds, _PASSAGE_SCHEMA
            )
            if longer == min_words:
                extended_df = extended_df.hint(
                    "rebalance", "least_name"
                ).sortWithinPartitions("least_name")
            candidates = work.stage(
                extended_df.withColumn("passage", F.xxhash64("text"))
            )
            work.free(passages, shared_seeds)
            passages = candidates
            if passages.isEmpty():
                break
        passage_offsets = passages.select(
            "doc_id", "passage", "digest", "start"
        ).distinct()
        duplicate_windows = _find_duplicate_windows(passages, min_words, work).join(
            passage_offsets, ["doc_id", "passage"]
        )
        start = F.col("start") + F.col("position")
        end = F.col("start") + F.col("last") + min_words
        spans = F.sort_array(
            F.collect_set(F.struct(start.alias("start"), end.alias("end")))
        )
        doc_spans = duplicate_windows.groupBy(
            F.struct("doc_id", "digest").alias("key")
        ).agg(spans.alias("spans"))
        merge_spans_udf = F.arrow_udf(
            _merge_spans, "array<struct<start: long, end: long>>"
        )
        return stage(doc_spans.withColumn("spans", merge_spans_udf("spans")))


def remove_duplicate_spans(
    docs: DataFrame, min_words: int = MIN_WORDS, shortest: int = MIN_WINDOW_WORDS
) -> DataFrame:
    """Remove the spans found by ``find_duplicate_spans`` from each row's text.

    Returns the input ``row`` as a struct, its ``spans`` (null if none), ``kept_text``, ``n_words`` and ``n_removed``. A
    span is removed with its trailing whitespace, or its leading whitespace at the end of a text; all other bytes are
    preserved. A null text stays null and has zero words.
    """
    docs_with_spans = to_keyed_rows(docs).join(
        find_duplicate_spans(docs, min_words, shortest), "key", "left"
    )
    result_col = F.arrow_udf(_cut, "kept_text string, n_words long, n_removed long")(
        "row.text", "spans"
    )
    return docs_with_spans.select("row", "spans", result_col.alias("cut")).select(
        "row", "spans", "cut.*"
    )


def deduplicate_substrings(
    docs: DataFrame, min_words: int = MIN_WORDS, shortest: int = MIN_WINDOW_WORDS
) -> DataFrame:
    """Remove duplicate passages from ``text``, dropping any document that loses all its words."""
    stripped_df = remove_duplicate_spans(docs, min_words, shortest)
    # Use explode rather than a filter, which Spark would push below the projection, running the UDF twice per text.
    should_keep = (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))
    updated_rows = F.when(
        should_keep, F.array(F.col("row").withField("text", F.col("kept_text")))
    )
    return stripped_df.select(F.explode(updated_rows).alias("row")).select("row.*")


def _repeated_seeds(
    passages: DataFrame, length: int, longer: int, work: Workspace
) -> DataFrame:
    """Return the ``positions`` of seeds shared with another document, for each passage that has any."""
    with Workspace() as level_work:
        seeds = level_work.stage(
            passages.mapInArrow(
                partial(_emit_seed_windows, length=length, longer=longer), _SEED_SCHEMA
            )
        )
        by_passage = _find_shared_windows(seeds, ["name"], level_work).groupBy(
            "doc_id", "passage"
        )
        return work.stage(by_passage.agg(F.collect_set("position").alias("positions")))


def _find_duplicate_windows(
    passages: DataFrame, length: int, work: Workspace
) -> DataFrame:
    """Return the full-length windows that also occur in a document with a smaller id."""
    windows = work.stage(
        passages.mapInArrow(partial(_emit_full_windows, length=length), _WINDOW_SCHEMA)
    )
    shared_windows = _find_shared_windows(
        windows.filter(F.isnotnull("name")), ["name", "second_name"], work
    )
    duplicates = shared_windows.filter(F.col("doc_id") > F.col("first_id"))
    return duplicates.select(*windows.columns).union(windows.filter(F.isnull("name")))


def _find_shared_windows(
    windows: DataFrame, hash_cols: list[str], work: Workspace
) -> DataFrame:
    """Return windows whose hashes occur in multiple documents, with the smallest document id as ``first_id``."""
    hash_stats = windows.groupBy(*hash_cols).agg(
        F.min("doc_id").alias("first_id"),
        F.max("doc_id").alias("last_id"),
        F.count("*").alias("occurrences"),
    )
    shared_hashes = work.stage(
        hash_stats.filter(F.col("first_id") < F.col("last_id")).drop("last_id")
    )
    return join_lookup(windows, shared_hashes, hash_cols, "occurrences")


def _hash_windows(
    word_hashes: np.ndarray, length: int, multiplier: int = _HASH_MULTIPLIERS[0]
) -> np.ndarray:
    """Hash every window of ``length`` words by recursively combining the hashes of its two halves."""
    if length == 1:
        return word_hashes
    half_hashes = _hash_windows(word_hashes, (length + 1) // 2, multiplier)
    shift = length // 2
    return splitmix64(
        half_hashes[:-shift] * np.uint64(multiplier) + half_hashes[shift:]
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    if width == 1:
        return values
    half_minima = _sliding_minimum(values, (width + 1) // 2)
    shift = width // 2
    return np.minimum(half_minima[:-shift], half_minima[shift:])


def _find_minimisers(
    hashes: np.ndarray, starts: np.ndarray, choices: int
) -> np.ndarray:
    """For each start, return the index of the smallest of the next ``choices`` hashes, taking the first on a tie."""
    sort_keys = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    return (_sliding_minimum(sort_keys, choices)[starts] & _POSITION_MASK).astype(
        np.int64
    )


def _find_runs(values: np.ndarray, max_step: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last value of each run of ascending values with gaps of at most ``max_step``."""
    breaks = np.flatnonzero(np.diff(values) > max_step)
    return np.concatenate([values[:1], values[breaks + 1]]), np.concatenate(
        [values[breaks], values[-1:]]
    )


def _build_location_columns(
    rows: pa.RecordBatch, words: TokenizedTexts, **word_positions: np.ndarray
) -> dict[str, pa.Array | np.ndarray]:
    """Convert chunk-level word positions to ``doc_id``, ``passage`` and passage-relative position columns."""
    row_idx = words.owners()[word_positions["position"]]
    relative_positions = {
        name: (values - words.first[row_idx]).astype(np.int32)
        for name, values in word_positions.items()
    }
    return {
        name: rows[name].take(row_idx) for name in ("doc_id", "passage")
    } | relative_positions


def _emit_seed_windows(
    batches: Iterable[pa.RecordBatch], length: int, longer: int
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_text_chunks(batches):
        words = TokenizedTexts(texts)
        hashes = _hash_windows(words.hashes(), length)
        seeds, _ = _find_runs(
            _find_minimisers(hashes, words.window_starts(longer), longer - length + 1),
            0,
        )
        yield pa.record_batch(
            _build_location_columns(rows, words, position=seeds)
            | {"name": hashes[seeds].view(np.int64)}
        )


def _emit_full_windows(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Emit each window with its hashes, or in a run of known duplicates if an earlier document in its chunk has it."""
    for rows, texts in iter_text_chunks(batches):
        words = TokenizedTexts(texts)
        starts, word_hashes = words.window_starts(length), words.hashes()
        hashes = np.stack(
            [
                _hash_windows(word_hashes, length, multiplier)[starts]
                for multiplier in _HASH_MULTIPLIERS
            ]
        ).view(np.int64)
        order = np.argsort(hashes[0])
        doc_ids = rows["doc_id"].to_numpy()[words.owners()[starts[order]]]
        is_group_start = np.diff(hashes[:, order], prepend=~hashes[:, order[:1]]).any(
            axis=0
        )
        is_duplicate = np.empty(len(starts), bool)
        is_duplicate[order] = (
            doc_ids
            > np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))[
                np.cumsum(is_group_start) - 1
            ]
        )

        first_occurrences = _build_location_columns(
            rows, words, position=starts[~is_duplicate], last=starts[~is_duplicate]
        )
        yield pa.record_batch(
            first_occurrences
            | {
                "name": hashes[0, ~is_duplicate],
                "second_name": hashes[1, ~is_duplicate],
            }
        )
        run_starts, run_ends = _find_runs(starts[is_duplicate], 1)
        null_hashes = dict.fromkeys(
            ["name", "second_name"], pa.nulls(len(run_starts), pa.int64())
        )
        yield pa.record_batch(
            _build_location_columns(rows, words, position=run_starts, last=run_ends)
            | null_hashes
        )


def _extend_seeds(
    batches: Iterable[pa.RecordBatch], length: int, longer: int, min_words: int
) -> Iterator[pa.RecordBatch]:
    """Emit passages of at least ``min_words`` words in which every window of ``longer`` words has a shared seed."""
    for rows, texts in iter_text_chunks(batches):
        words = TokenizedTexts(texts)
        positions = rows["positions"]
        is_shared = np.zeros(len(words.starts), bool)
        is_shared[
            words.first[pc.list_parent_indices(positions).to_numpy()]
            + positions.flatten().to_numpy()
        ] = True
        starts, hashes = words.window_starts(longer), _hash_windows(
            words.hashes(), length
        )
        run_starts, run_ends = _find_runs(
            starts[is_shared[_find_minimisers(hashes, starts, longer - length + 1)]], 1
        )
        is_long_enough = run_ends + longer - run_starts >= min_words
        run_starts, run_ends = (
            run_starts[is_long_enough],
            run_ends[is_long_enough] + longer - 1,
        )
        row_idx = words.owners()[run_starts]
        byte_ranges = zip(
            row_idx,
            words.starts[run_starts] - words.origins[row_idx],
            words.ends[run_ends] - words.origins[row_idx],
        )
        min_hashes = [
            hashes[first : last - length + 2].min()
            for first, last in zip(run_starts, run_ends)
        ]
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"].take(row_idx),
                "digest": rows["digest"].take(row_idx),
                "start": rows["start"].to_numpy()[row_idx]
                + run_starts
                - words.first[row_idx],
                "text": to_string_array(
                    [texts[i][begin:end] for i, begin, end in byte_ranges]
                ),
                "least_name": np.array(min_hashes, np.uint64).view(np.int64),
            }
        )


def _merge_spans(spans: pa.Array) -> pa.Array:
    """Merge adjacent or overlapping spans within each sorted list."""
    row_offsets = pc.list_parent_indices(spans).to_numpy().astype(np.int64) << 32
    starts, ends = (
        row_offsets + spans.flatten().field(name).to_numpy()
        for name in ("start", "end")
    )
    running_max_end = np.maximum.accumulate(ends)
    is_group_start = np.append(True, starts[1:] > running_max_end[:-1])
    bounds = [
        pa.array(values - row_offsets[is_group_start])
        for values in (
            starts[is_group_start],
            running_max_end[np.roll(is_group_start, -1)],
        )
    ]
    return to_list_array(
        pa.StructArray.from_arrays(bounds, ["start", "end"]),
        np.bincount(row_offsets[is_group_start] >> 32),
    )


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    stripped_texts, n_words, n_removed = [], [], []
    for chunk in iter_chunk_slices(texts):
        raw_texts = to_utf8_bytes(texts[chunk])
        words = TokenizedTexts(raw_texts)
        n_words.append(words.counts)
        for i, (text, text_spans) in enumerate(
            zip(raw_texts, spans[chunk].to_pylist())
        ):
            starts = words.starts[words.first[i] : words.first[i + 1]]
            stripped, removed_count = (
                _strip_spans(text, starts - words.origins[i], text_spans)
                if text_spans
                else (text, 0)
            )
            stripped_texts.append(stripped)
            n_removed.append(removed_count)
    kept_text = pc.if_else(texts.is_valid(), to_string_array(stripped_texts), None)
    columns = [
        kept_text,
        pa.array(np.concatenate(n_words)),
        pa.array(n_removed, pa.int64()),
    ]
    return pa.StructArray.from_arrays(columns, ["kept_text", "n_words", "n_removed"])


def _strip_spans(
    text: bytes, word_starts: np.ndarray, spans: list[dict]
) -> tuple[bytes, int]:
    """Return the text with the spans removed, and the number of words removed."""
    word_bounds = np.array([(span["start"], span["end"]) for span in spans])
    byte_offsets = [
        0,
        *np.append(word_starts, len(text))[word_bounds.ravel()],
        len(text),
    ]
    stripped = b"".join(
        text[begin:end] for begin, end in zip(byte_offsets[0::2], byte_offsets[1::2])
    )
    return (
        stripped.rstrip() if word_bounds[-1, 1] == len(word_starts) else stripped
    ), int(np.diff(word_bounds).sum())
