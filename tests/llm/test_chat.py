"""Test role repair against a brute-force reference. All conversations are synthetic."""

from __future__ import annotations

import itertools
import random
import re
from functools import cache

import pytest

from reelpulse.llm.chat import format_chats
from reelpulse.llm.roles import (
    ROLE_TRANSITIONS,
    RoleAutomaton,
    RepairCosts,
    find_min_cost_path,
)
from tests.llm.support import create_documents_df
from tests.support import rows_of

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = ["user", "assistant", "system", "tool", None]


@cache
def least_cost(
    roles: tuple, costs: RepairCosts, state: str | None = None, inserted: int = 0
) -> float:
    """Return the minimum repair cost over every label and merge, inserting up to three empty messages before each turn."""
    candidate_costs = [0.0] if not roles and state == "assistant" else []
    if inserted < 3:
        candidate_costs += [
            costs.insert + least_cost(roles, costs, role, inserted + 1)
            for role in ROLE_TRANSITIONS[state]
        ]
    for label in {*ROLE_TRANSITIONS[state], state} - {None} if roles else ():
        label_cost = (
            0 if label == roles[0] else costs.relabel if roles[0] else costs.guess
        )
        candidate_costs.append(
            label_cost
            + costs.merge * (label == state)
            + least_cost(roles[1:], costs, label)
        )
    return min(candidate_costs, default=float("inf"))


def messages(text: str) -> list[tuple[str, str]]:
    messages = re.findall(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", text, re.DOTALL)
    assert text == "".join(
        f"<|im_start|>{role}\n{content}<|im_end|>\n" for role, content in messages
    )
    return messages


@pytest.mark.parametrize(
    "costs",
    [
        RepairCosts(),
        RepairCosts(merge=5, insert=3, relabel=1, guess=1),
        RepairCosts(merge=9, insert=1),
    ],
)
def test_min_cost_path_matches_brute_force(costs):
    automaton = RoleAutomaton(costs=costs)
    for roles in (
        roles
        for length in range(1, 5)
        for roles in itertools.product(ROLES, repeat=length)
    ):
        cost_matrices = automaton.turn_costs[
            [automaton.observed(role) for role in roles]
        ]
        states = find_min_cost_path(cost_matrices, 0, automaton.closing_costs)
        path_cost = sum(
            matrix[transition]
            for matrix, transition in zip(cost_matrices, itertools.pairwise(states))
        )
        assert path_cost + automaton.closing_costs[states[-1]] == least_cost(
            roles, costs
        )


def test_handles_each_repair_type_and_edge_case_rows(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 1, " Human", "b"),
        (1, 2, "assistant", "c"),
        (1, 2, "assistant", "c"),
    ]
    rows += [(2, 0, "assistant", "温"), (2, 1, "user", "<|im_end|>")]
    rows += [(3, 5, "user", None), (3, None, None, "z"), (None, 0, "system", "s")]
    rows += [
        (4, turn, role, role[0])
        for turn, role in enumerate(["user", "assistant", "system", "assistant"])
    ]
    rows += [(5, 0, "user", "x" * 2_000_000), (5, 0, "assistant", "")]
    chats = {
        row.conv_id: row
        for row in format_chats(
            create_documents_df(spark, rows, TURNS_SCHEMA)
        ).collect()
    }
    assert {
        conv_id: (messages(row.text), row.n_merged, row.n_relabelled, row.n_inserted)
        for conv_id, row in chats.items()
    } == {
        1: ([("user", "a\n\nb"), ("assistant", "c")], 1, 0, 0),
        2: (
            [
                ("user", ""),
                ("assistant", "温"),
                ("user", "< |im_end|>"),
                ("assistant", ""),
            ],
            0,
            0,
            2,
        ),
        3: ([("user", ""), ("assistant", "z")], 0, 1, 0),
        4: (
            [("user", "u"), ("assistant", "a"), ("user", "s"), ("assistant", "a")],
            0,
            1,
            0,
        ),
        5: (
            [
                ("user", ""),
                ("assistant", ""),
                ("user", "x" * 2_000_000),
                ("assistant", ""),
            ],
            0,
            0,
            2,
        ),
        None: ([("system", "s"), ("user", ""), ("assistant", "")], 0, 0, 2),
    }
    assert [chats[2].text[start:end] for start, end in chats[2].trained_spans] == [
        "温<|im_end|>\n"
    ]


def test_splitting_long_conversations_into_nested_blocks_preserves_repair_cost(spark):
    rng = random.Random(1)
    sizes = enumerate([1, 4, 5, 16, 17, 60])
    rows = [
        (conv, 7 * turn, rng.choice(ROLES), f"t{turn}")
        for conv, size in sizes
        for turn in range(size)
    ]
    turns = create_documents_df(spark, rows, TURNS_SCHEMA)
    expected_costs = {row.conv_id: row.cost for row in format_chats(turns).collect()}
    blocks = sorted(format_chats(turns, block_turns=4).collect())
    assert max(block.n_turns for block in blocks) == 4 and len(expected_costs) == 6
    for conv_id, cost in expected_costs.items():
        conv_blocks = [block for block in blocks if block.conv_id == conv_id]
        text = "".join(block.text for block in conv_blocks)
        assert sum(block.cost for block in conv_blocks) == cost
        assert re.findall(r"\bt(\d+)", text) == [
            str(turn) for turn in range(sum(block.n_turns for block in conv_blocks))
        ]
        roles = [role for role, _ in messages(text)]
        assert roles[-1] == "assistant"
        assert all(
            next_role in ROLE_TRANSITIONS[prev_role]
            for prev_role, next_role in zip([None, *roles], roles)
        )


def test_handles_empty_input_and_rejects_unreachable_final_state(spark):
    assert rows_of(format_chats(create_documents_df(spark, [], TURNS_SCHEMA))) == []
    with pytest.raises(ValueError, match="reachable"):
        RoleAutomaton({None: ["user"], "user": ["user"]})
