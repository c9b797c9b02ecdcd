"""Render conversations for training after applying the minimum-cost repair that makes their role sequences valid.

Most conversations are repaired in a single task. Long ones are split into blocks of turns, and the repair is still
globally optimal: each block is reduced to a state transition cost matrix, the minimum-cost path through those matrices
determines the boundary states, and each block is then repaired between its entry and exit states. If there are too many
blocks, they are grouped recursively in the same way.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelpulse.llm.roles import RoleAutomaton, find_min_cost_path, min_plus_product
from reelpulse.operators.ranking import rank_in_group
from reelpulse.sources.scratch import stage

BLOCK_TURNS = 512

_RENDERED_SCHEMA = (
    "conv_id long, part long, text string, roles array<string>, trained_spans array<struct<start: long, end: long>>, "
    "n_turns long, n_merged long, n_relabelled long, n_inserted long, cost double"
)
_COST_MATRIX_TYPE = "array<array<double>>"
_RENDER_BATCH_SIZE = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering messages. Defaults to ChatML.

    ``reserved`` strings in a message would be read as special tokens, so a space is inserted after their first character.
    """

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    between_merged: str = "\n\n"
    reserved: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")
    trained_role: str = "assistant"

    def escaped(self, text: str) -> str:
        """Return the text with reserved tokens escaped."""
        for token in self.reserved:
            text = text.replace(token, f"{token[0]} {token[1:]}")
        return text


def format_chats(
    turns_df: DataFrame,
    automaton: RoleAutomaton = RoleAutomaton(),
    template: ChatTemplate = ChatTemplate(),
    block_turns: int = BLOCK_TURNS,
) -> DataFrame:
    """Repair and render conversations from rows with ``conv_id``, ``turn``, ``role`` and ``text`` columns.

    Returns one row per ``conv_id`` and ``part`` (a block of up to ``block_turns`` turns). Concatenating ``text`` in part
    order gives the full conversation. ``roles`` lists the roles of the messages that start in the part. ``trained_spans``
    holds the code point ranges to train on: the assistant's content and closing token, excluding inserted and empty
    turns. The count columns and ``cost`` describe the repair.

    Turns are ordered by number (nulls last), with ties broken by role and then text hash. Identical rows are deduplicated.
    Null text is treated as empty, a null role as unknown, and all rows with a null ``conv_id`` as one conversation.
    """
    if block_turns < 2:
        raise ValueError("a block needs room for two turns")
    # Use structs so comparisons and joins are null-safe when the ID or turn number is null.
    conv_key = F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias("key")
    sort_key = F.struct(
        F.isnull("turn").alias("last"),
        "turn",
        "role",
        F.xxhash64("text").alias("digest"),
    ).alias("place")
    keyed_df = turns_df.select(conv_key, sort_key, "text")
    sorted_turns = F.sort_array(F.collect_set(F.struct("place", "text"))).alias("turns")

    long_keys_df = stage(
        keyed_df.groupBy("key")
        .count()
        .where(F.col("count") > block_turns)
        .select("key")
    )
    blocks_df = _with_default_boundary_states(
        keyed_df.join(long_keys_df, "key", "left_anti").groupBy("key").agg(sorted_turns)
    )
    if not long_keys_df.isEmpty():
        ranked_df = rank_in_group(
            keyed_df.join(long_keys_df, "key", "left_semi").distinct(),
            ["key"],
            ["place"],
            "rank",
        )
        parts_df = stage(
            ranked_df.groupBy(
                "key", F.expr(f"(rank - 1) div {block_turns}").alias("part")
            ).agg(sorted_turns)
        )

        def compute_cost_matrix(roles: list[str | None]) -> list[list[float]]:
            return min_plus_product(
                automaton.turn_costs[[automaton.observed(role) for role in roles]]
            ).tolist()

        costs_df = parts_df.select(
            "key",
            "part",
            F.udf(compute_cost_matrix, _COST_MATRIX_TYPE, useArrow=False)(
                "turns.place.role"
            ).alias("costs"),
        )
        blocks_df = blocks_df.unionByName(
            parts_df.join(
                _compute_boundary_states(stage(costs_df), automaton, block_turns),
                ["key", "part"],
            )
        )

    flattened_df = blocks_df.select(
        "key.conv_id", "part", "entry", "exit", "turns.place.role", "turns.text"
    )
    schema = StructType.fromDDL(_RENDERED_SCHEMA)
    render = partial(
        _render_batches,
        automaton=automaton,
        template=template,
        schema=to_arrow_schema(schema),
    )
    return flattened_df.mapInArrow(render, schema)


def _with_default_boundary_states(groups_df: DataFrame) -> DataFrame:
    """Mark each group as a full conversation: ``entry`` is the start state, and a null ``exit`` allows any valid ending."""
    return groups_df.withColumns(
        {
            "part": F.lit(0).cast("long"),
            "entry": F.lit(0),
            "exit": F.lit(None).cast("int"),
        }
    )


def _compute_boundary_states(
    blocks_df: DataFrame, automaton: RoleAutomaton, fan_in: int
) -> DataFrame:
    """Compute each block's ``entry`` and ``exit`` states on the minimum-cost path through its conversation's ``costs``."""
    block_matrices = F.sort_array(
        F.collect_list(F.struct(F.col("part").alias("number"), "costs"))
    )["costs"].alias("members")
    groups_df = blocks_df.groupBy(
        "key", F.expr(f"part div {fan_in}").alias("group")
    ).agg(block_matrices)
    groups_df = stage(groups_df.withColumnRenamed("group", "part"))
    if groups_df.where(F.col("part") > 0).isEmpty():
        groups_df = _with_default_boundary_states(groups_df)
    else:
        costs = F.udf(
            lambda matrices: min_plus_product(np.array(matrices)).tolist(),
            _COST_MATRIX_TYPE,
            useArrow=False,
        )("members")
        group_states_df = _compute_boundary_states(
            groups_df.select("key", "part", costs.alias("costs")), automaton, fan_in
        )
        groups_df = groups_df.join(group_states_df, ["key", "part"])

    def compute_block_states(
        matrices: list, entry_state: int, exit_state: int | None
    ) -> list[tuple[int, int | None]]:
        states = _path(automaton, np.array(matrices), entry_state, exit_state)
        return list(zip(states, [*states[1:-1], exit_state]))

    states = F.udf(
        compute_block_states, "array<struct<entry: int, exit: int>>", useArrow=False
    )("members", "entry", "exit")
    exploded_df = groups_df.select(
        "key", "part", F.posexplode(states).alias("number", "states")
    )
    return exploded_df.select(
        "key", (F.col("part") * fan_in + F.col("number")).alias("part"), "states.*"
    )


def _path(
    automaton: RoleAutomaton,
    matrices: np.ndarray,
    entry_state: int,
    exit_state: int | None,
) -> list[int]:
    fixed_exit_costs = np.where(
        np.arange(len(automaton.roles)) == exit_state, 0, np.inf
    )
    return find_min_cost_path(
        matrices,
        entry_state,
        automaton.closing_costs if exit_state is None else fixed_exit_costs,
    )


def _render_batches(
    batches: Iterable[pa.RecordBatch],
    automaton: RoleAutomaton,
    template: ChatTemplate,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _RENDER_BATCH_SIZE):
            blocks = batch.slice(start, _RENDER_BATCH_SIZE).to_pylist()
            yield pa.RecordBatch.from_pylist(
                [_render_block(block, automaton, template) for block in blocks], schema
            )


def _render_block(
    block: dict, automaton: RoleAutomaton, template: ChatTemplate
) -> dict:
    """Render a block as one output row. A message stays open until the next starts, since later turns may merge into it."""
    observed_roles = [automaton.observed(role) for role in block["role"]]
    states = _path(
        automaton, automaton.turn_costs[observed_roles], block["entry"], block["exit"]
    )
    buffer = _RenderBuffer(template, automaton.roles[states[0]])
    stats = Counter(n_turns=len(observed_roles))
    for observed_role, prev_state, next_state, text in zip(
        observed_roles, states, states[1:], block["text"]
    ):
        cost, inserted_roles = automaton.step(observed_role, prev_state, next_state)
        if inserted_roles is None:
            buffer.write(template.between_merged)
        else:
            buffer.open(*inserted_roles, automaton.roles[next_state])
        buffer.say(text or "")
        stats.update(
            n_merged=inserted_roles is None,
            n_relabelled=observed_role != next_state,
            n_inserted=len(inserted_roles or ()),
            cost=cost,
        )
    if block["exit"] is None:
        closing_roles = automaton.ending(states[-1])
        buffer.open(*closing_roles)
        buffer.write(template.closing)
        stats.update(
            n_inserted=len(closing_roles), cost=automaton.closing_costs[states[-1]]
        )
    rendered = {
        "text": "".join(buffer.parts),
        "roles": buffer.roles,
        "trained_spans": buffer.spans,
    }
    return {"conv_id": block["conv_id"], "part": block["part"], **rendered, **stats}


class _RenderBuffer:
    """Buffer for rendered text, roles and training spans. It can resume an open message with the given role."""

    def __init__(self, template: ChatTemplate, role: str | None) -> None:
        self._template = template
        self._role = role
        self._length = 0
        self._trained = role == template.trained_role
        self.parts, self.roles, self.spans = [], [], []

    def open(self, *roles: str) -> None:
        for role in roles:
            if self._role is not None:
                self.write(self._template.closing)
            self._role, self._trained = role, False
            self.write(self._template.opening.format(role=role))
            self.roles.append(role)

    def say(self, text: str) -> None:
        if text:
            self._trained = self._role == self._template.trained_role
            self.write(self._template.escaped(text))

    def write(self, text: str) -> None:
        if self._trained and not (self.spans and self.spans[-1]["end"] == self._length):
            self.spans.append({"start": self._length})
        self.parts.append(text)
        self._length += len(text)
        if self._trained:
            self.spans[-1]["end"] = self._length
