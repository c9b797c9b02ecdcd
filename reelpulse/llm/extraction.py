"""Extract the main text of web pages using a conditional random field (CRF) over their DOM trees.

Each node has a binary label: main content or boilerplate. Node features determine the unary potentials, and pairwise
potentials link each parent and child. Sum-product message passing, from the leaves to the root and back, gives exact
marginals for every node. Predictions therefore depend on context: a short paragraph surrounded by content is kept,
while a long comment surrounded by boilerplate is dropped.
"""

from __future__ import annotations

from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.llm.batches import (
    to_utf8_bytes,
    to_list_array,
    map_texts,
    sizes_to_offsets,
    iter_chunk_slices,
)
from reelpulse.llm.dom import DomTreeParser
from reelpulse.llm.fitting import minimise_lbfgs
from reelpulse.llm.forest import FEATURE_SLOTS, NUM_NODE_KINDS, Forest, ParsedPages
from reelpulse.llm.rows import sample_by_hash
from reelpulse.sources.scratch import Workspace

MAX_TRAINING_PAGES = 2_000
MAX_TRAINING_NODES = 300_000
BLOCK_SEPARATOR = "\n\n"

_L2_PENALTY = 0.3
_EXAMPLE_SCHEMA = "parents array<int>, depths array<int>, kinds array<int>, labels array<int>, features array<smallint>"


@dataclass(frozen=True)
class ContentModel:
    """CRF log potentials: a content weight per feature slot, and edge weights by child kind, parent and child label."""

    node_weights: list[float]
    edge_weights: list[list[list[float]]]

    def blocks(self, html: Column | str) -> Column:
        """Return all visible blocks of a full page in order, each with its ``text`` and content ``probability``."""
        node_weights = np.array(self.node_weights)
        edge_weights = np.array(self.edge_weights)

        def predict_batch(documents: list[bytes]) -> pa.Array:
            pages = _parse_pages(documents)
            probs, *_ = compute_marginals(
                pages,
                node_weights[pages.features()].sum(axis=1),
                edge_weights[pages.kinds],
            )
            columns = [
                pa.array(filter(None, pages.texts), pa.string()),
                pa.array(probs[pages.is_text]),
            ]
            block_counts = np.bincount(
                pages.page[pages.is_text], minlength=len(documents)
            )
            return to_list_array(
                pa.StructArray.from_arrays(columns, ["text", "probability"]),
                block_counts,
            )

        return map_texts(
            html, predict_batch, "array<struct<text: string, probability: double>>"
        )

    def main_text(self, html: Column | str, threshold: float = 0.5) -> Column:
        """Join blocks scoring at least ``threshold`` with blank lines. Empty if the page is null or none qualify."""
        content_blocks = F.filter(
            self.blocks(html), lambda block: block["probability"] >= threshold
        )
        return F.array_join(content_blocks["text"], BLOCK_SEPARATOR)


def compute_marginals(
    forest: Forest, unary: np.ndarray, pairwise: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run sum-product inference, given the log potentials of each node's content label and of its parent edge.

    ``pairwise`` is indexed by node, parent label and node label. Returns each node's content probability, the joint
    probabilities of each edge (zero for a root), and the sum of all trees' log partition functions.
    """
    subtree_scores = np.column_stack([np.zeros(len(unary)), unary])
    messages = np.zeros((len(unary), 2))
    for level in reversed(forest.levels):
        joint = pairwise[level] + subtree_scores[level, None, :]
        messages[level] = np.logaddexp(joint[:, :, 0], joint[:, :, 1])
        for label in (0, 1):
            np.add.at(
                subtree_scores[:, label], forest.parents[level], messages[level, label]
            )
    log_partitions = np.logaddexp(*subtree_scores[forest.roots].T)

    node_probs = np.empty((len(unary), 2))
    edge_probs = np.zeros((len(unary), 2, 2))
    node_probs[forest.roots] = np.exp(
        subtree_scores[forest.roots] - log_partitions[:, None]
    )
    for level in forest.levels:
        conditional_probs = np.exp(
            pairwise[level] + subtree_scores[level, None, :] - messages[level, :, None]
        )
        edge_probs[level] = joint = (
            node_probs[forest.parents[level], :, None] * conditional_probs
        )
        node_probs[level] = joint[:, 0] + joint[:, 1]
    return node_probs[:, 1], edge_probs, float(log_partitions.sum())


def train(
    labelled_pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_nodes: int = MAX_TRAINING_NODES,
) -> ContentModel:
    """Fit the potentials by maximum likelihood to pages with ``html`` and ground-truth ``main_text``.

    A block is labelled as content if it matches a main text block, and an element if it contains such a block. The
    sample has at most ``max_pages`` pages and ``max_nodes`` nodes. Rows with nulls are dropped; if no rows remain, the
    returned model keeps every block.
    """
    sample = sample_by_hash(
        labelled_pages.select("html", "main_text").dropna(),
        max_pages,
        "html",
        "main_text",
    )
    example = F.arrow_udf(_build_training_examples, _EXAMPLE_SCHEMA)(
        "html", "main_text"
    ).alias("example")
    with Workspace() as workspace:
        repartitioned = sample.repartition(
            labelled_pages.sparkSession.sparkContext.defaultParallelism
        )
        parsed = workspace.stage(
            repartitioned.select(
                F.xxhash64("html", "main_text").alias("ticket"), example
            )
        )
        totals = parsed.select(
            "ticket",
            F.sum(F.size("example.parents"))
            .over(Window.orderBy("ticket"))
            .alias("nodes"),
        )
        cutoff = (
            totals.filter(F.col("nodes") <= max_nodes).agg(F.max("ticket")).scalar()
        )
        examples = (
            parsed.filter(F.col("ticket") <= cutoff)
            .select("ticket", "example.*")
            .toArrow()
            .sort_by("ticket")
        )
    if not examples.num_rows:
        return ContentModel(
            [1.0] * FEATURE_SLOTS, np.zeros((NUM_NODE_KINDS, 2, 2)).tolist()
        )
    return _fit_model(examples)


def _parse_pages(documents: list[bytes]) -> ParsedPages:
    parser = DomTreeParser()
    return ParsedPages(
        [parser.read(document.decode("utf-8-sig", "replace")) for document in documents]
    )


def _build_training_examples(htmls: pa.Array, main_texts: pa.Array) -> pa.Array:
    batches = []
    for chunk in iter_chunk_slices(htmls):
        pages = _parse_pages(to_utf8_bytes(htmls[chunk]))
        offsets = sizes_to_offsets(pages.sizes)
        is_content = np.zeros(len(pages.parents), bool)
        for page_start, page_end, main_text in zip(
            offsets, offsets[1:], to_utf8_bytes(main_texts[chunk])
        ):
            blocks = page_start + np.flatnonzero(pages.is_text[page_start:page_end])
            expected = [
                " ".join(block.split())
                for block in main_text.decode(errors="replace").split(BLOCK_SEPARATOR)
            ]
            matcher = SequenceMatcher(
                None, [pages.texts[block] for block in blocks], expected, autojunk=False
            )
            for start, _, length in matcher.get_matching_blocks():
                is_content[blocks[start : start + length]] = True
        features = pages.features()
        node_arrays = [
            pages.parents - offsets[pages.page],
            pages.depths,
            pages.kinds,
            pages.gathered(is_content) > 0,
        ]
        columns = [
            to_list_array(values.astype(np.int32), pages.sizes)
            for values in node_arrays
        ]
        columns.append(to_list_array(features.ravel(), pages.sizes * features.shape[1]))
        batches.append(
            pa.StructArray.from_arrays(
                columns, ["parents", "depths", "kinds", "labels", "features"]
            )
        )
    return pa.concat_arrays(batches)


def _fit_model(examples: pa.Table, max_iter: int = 80) -> ContentModel:
    """Fit the CRF with L-BFGS. The log-likelihood gradient is the observed minus the expected feature counts."""
    names = ("parents", "depths", "kinds", "labels", "features")
    parents, depths, kinds, labels, features = (
        pc.list_flatten(examples[name]).to_numpy() for name in names
    )
    sizes = pc.list_value_length(examples["parents"]).to_numpy()
    forest = Forest(parents + np.repeat(sizes_to_offsets(sizes)[:-1], sizes), depths)
    # Many nodes have identical features, so deduplicate the feature rows and score each only once.
    rows = features.view(f"V{features.nbytes // len(labels)}")
    unique_rows, row_ids = np.unique(rows, return_inverse=True)
    unique_rows = (
        unique_rows.view(np.int16).reshape(len(unique_rows), -1).astype(np.int64)
    )
    kind_mask = np.eye(NUM_NODE_KINDS)[kinds].T * (depths > 0)
    edge_counts = kind_mask @ np.eye(4)[2 * labels[forest.parents] + labels]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        unary = params[unique_rows].sum(axis=1)[row_ids]
        edge_weights = params[FEATURE_SLOTS:]
        probs, edge_probs, log_partition = compute_marginals(
            forest, unary, edge_weights.reshape(NUM_NODE_KINDS, 2, 2)[kinds]
        )
        loss = (
            log_partition
            - unary @ labels
            - edge_weights @ edge_counts.ravel()
            + _L2_PENALTY * params @ params
        )
        residuals = np.repeat(
            np.bincount(row_ids, probs - labels), unique_rows.shape[1]
        )
        edge_gradient = kind_mask @ edge_probs.reshape(-1, 4) - edge_counts
        return (
            loss,
            np.append(
                np.bincount(unique_rows.ravel(), residuals, FEATURE_SLOTS),
                edge_gradient,
            )
            + 2 * _L2_PENALTY * params,
        )

    weights = minimise_lbfgs(
        objective, np.zeros(FEATURE_SLOTS + 4 * NUM_NODE_KINDS), max_iter
    )
    return ContentModel(
        weights[:FEATURE_SLOTS].tolist(),
        weights[FEATURE_SLOTS:].reshape(NUM_NODE_KINDS, 2, 2).tolist(),
    )
