"""Valid role transitions in a conversation, and minimum-cost repair of invalid role sequences.

The automaton's state is the role of the latest message. Each turn is a matrix of state transition costs, a sequence of
turns is the (min, +) product of those matrices, and the optimal repair is a shortest path through them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np

# Maps each role to the roles that may follow it. None maps to the roles that may start a conversation.
ROLE_TRANSITIONS = {
    None: ("user", "system"),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "system": ("user",),
    "tool": ("assistant",),
}
# Maps role names used by other datasets to the canonical names.
ROLE_ALIASES = {
    "human": "user",
    "bot": "assistant",
    "model": "assistant",
    "developer": "system",
    "function": "tool",
}


@dataclass(frozen=True)
class RepairCosts:
    """Costs of merging a turn into the previous message, inserting an empty message, and relabelling a turn.

    ``guess`` is the cost of labelling a turn whose role is null or unknown. Relabelling a known role is the most
    expensive repair by default, because it attributes the text to a different speaker.
    """

    merge: float = 1.0
    insert: float = 2.0
    relabel: float = 4.0
    guess: float = 0.5


class RoleAutomaton:
    """State machine defined by valid role transitions, final roles and repair costs. State 0 is the start state."""

    def __init__(
        self,
        transitions: Mapping[str | None, Sequence[str]] = ROLE_TRANSITIONS,
        final_roles: Sequence[str] = ("assistant",),
        costs: RepairCosts = RepairCosts(),
    ) -> None:
        self.roles = [None, *(role for role in transitions if role is not None)]
        self.costs = costs
        self._paths = [_find_shortest_paths(transitions, role) for role in self.roles]
        self._endings = [
            (
                ()
                if role in final_roles
                else min(
                    (
                        paths[final_role]
                        for final_role in final_roles
                        if final_role in paths
                    ),
                    key=len,
                    default=None,
                )
            )
            for role, paths in zip(self.roles, self._paths)
        ]
        if None in self._endings:
            raise ValueError("a final role must be reachable from every role")
        self.closing_costs = np.array(
            [costs.insert * len(ending) for ending in self._endings]
        )
        shape = (len(self.roles),) * 3
        self.turn_costs = np.reshape(
            [self.step(*index)[0] for index in np.ndindex(shape)], shape
        )

    def observed(self, role: str | None) -> int:
        """Return the state for a role name or alias, ignoring case and surrounding whitespace, or 0 if unknown."""
        name = (role or "").strip().lower()
        name = name if name in self.roles else ROLE_ALIASES.get(name)
        return self.roles.index(name) if name in self.roles else 0

    def step(
        self, observed: int, from_state: int, to_state: int
    ) -> tuple[float, tuple[str, ...] | None]:
        """Return the transition cost and the roles of the empty messages to insert first (None for a merge)."""
        if to_state == 0:
            return np.inf, ()
        label_cost = (
            0.0
            if observed == to_state
            else self.costs.relabel if observed else self.costs.guess
        )
        path = self._paths[from_state].get(self.roles[to_state])
        insert_cost = np.inf if path is None else self.costs.insert * (len(path) - 1)
        if from_state == to_state and self.costs.merge < insert_cost:
            return label_cost + self.costs.merge, None
        return label_cost + insert_cost, path[:-1] if path else ()

    def ending(self, state: int) -> tuple[str, ...]:
        """Return the roles of the empty messages needed to reach a final role from ``state``."""
        return self._endings[state]


def min_plus_product(matrices: Sequence[np.ndarray]) -> np.ndarray:
    """Return the (min, +) product of the matrices: the minimum total cost between each pair of states."""
    return reduce(lambda acc, matrix: (acc[:, :, None] + matrix).min(axis=1), matrices)


def find_min_cost_path(
    matrices: Sequence[np.ndarray], start_state: int, exit_costs: np.ndarray
) -> list[int]:
    """Return the start state and the state after each matrix on a minimum-cost path. Ties break lexicographically."""
    costs_to_go = [exit_costs]
    for matrix in matrices[:0:-1]:
        costs_to_go.append((matrix + costs_to_go[-1]).min(axis=1))
    states = [start_state]
    for matrix, remaining_costs in zip(matrices, reversed(costs_to_go)):
        states.append(int((matrix[states[-1]] + remaining_costs).argmin()))
    return states


def _find_shortest_paths(
    transitions: Mapping[str | None, Sequence[str]], start: str | None
) -> dict[str, tuple[str, ...]]:
    """Find the shortest path to each reachable role by BFS. Paths omit the initial ``start`` and include the target."""
    paths = {}
    queue = [(role,) for role in transitions[start]]
    for path in queue:
        if path[-1] not in paths:
            paths[path[-1]] = path
            queue += [(*path, role) for role in transitions[path[-1]]]
    return paths
