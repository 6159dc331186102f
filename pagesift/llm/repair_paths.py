"""Find the minimum-cost edits that make roles alternate, breaking ties lexicographically by prefix doubling.

A node pairs a position in a segment of messages with a state of the automaton for ``(s?(ua)+)?``, and an arc is an
edit. Dynamic programming computes each node's cost-to-go, which identifies the optimal arcs. Each optimal arc is then
ranked by the smallest audit string of 1, 2, 4, ... letters that starts with it, with a jump pointer to where that
string ends. The ranks break ties between a node's arcs, and the pointers reconstruct a path of n edits in log n steps.
The computation is vectorized across segments.

A segment can also be summarized as a *transfer matrix*: the cost and rank of its best path between each pair of states.
These matrices compose, so a conversation's segments can be repaired separately and still give the global optimum.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from pagesift.llm.batches import sizes_to_offsets

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
N_STATES = len(STATES)
# Sentinel exit for the last segment of a conversation: end in whichever accepting state is best.
CLOSE = N_STATES

# A message is encoded as speaker * len(CONDITIONS) + condition.
SPEAKERS = "sua"
SOUND, TRUNCATED, UNUSABLE = CONDITIONS = range(3)
_CUT = (len(SPEAKERS) + 1) * len(CONDITIONS)
_END = _CUT + 1

# Edits are ordered by their audit letters. STOP emits no letter, so it sorts first.
EDITS = (None, "Delete", "Insert", "Keep", "Rerole")
STOP, DELETE, INSERT, KEEP, REROLE = range(len(EDITS))
CONSUMES = np.array([0, 1, 0, 1, 1])
# The role an edit assigns in each state, and the resulting state.
EXPECTED_ROLES = ("user", "user", "assistant", "user")
_AFTER_EXPECTED = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
_INFINITE_COST = 2**48


class Paths(NamedTuple):
    """A batch of edit paths, with one ``cost`` and ``rank`` per path.

    ``bounds`` holds each path's offsets into the per-edit arrays. ``place`` and ``state`` are the message position
    and automaton state before each ``edit``.
    """

    cost: np.ndarray
    rank: np.ndarray
    bounds: np.ndarray
    edit: np.ndarray
    place: np.ndarray
    state: np.ndarray


@dataclass(frozen=True)
class RepairCosts:
    """Edit costs. Keeping a message is free, but a truncated message incurs a ``truncated`` penalty unless deleted."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "edits must cost something, and truncation must not be rewarded"
            )

    def repairs(
        self,
        codes: np.ndarray,
        bounds: np.ndarray,
        entry_states: np.ndarray,
        exit_states: np.ndarray,
    ) -> Paths:
        """Find the best path through each segment of message ``codes``, from each of its entry states to its exit.

        ``entry_states`` has one row per segment. A non-final segment ends at its last message; later insertions
        belong to the next segment. ``place`` is the number of messages in the segment before the edit. Ranks give
        the lexicographic order of all audit strings within a single call.
        """
        symbols = np.insert(
            codes.astype(np.intp),
            bounds[1:],
            np.where(exit_states == CLOSE, _END, _CUT),
        )
        bounds = bounds + np.arange(len(bounds))
        cost_to_go = self._costs_to_go(symbols, bounds, exit_states)
        segment_starts = np.repeat(bounds[:-1], entry_states.shape[1])
        start_nodes = segment_starts * N_STATES + entry_states.ravel()
        rank, path_bounds, nodes, edits = find_lexicographic_min_paths(
            *self._optimal_arcs(symbols, cost_to_go), start_nodes
        )
        positions = nodes // N_STATES - np.repeat(segment_starts, np.diff(path_bounds))
        return Paths(
            cost_to_go.ravel()[start_nodes],
            rank,
            path_bounds,
            edits,
            positions,
            nodes % N_STATES,
        )

    def transfers(self, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the transfer matrices, indexed by ``[segment, cost or rank, entry state, exit state]``."""
        n_segments = len(bounds) - 1
        tiled_bounds = sizes_to_offsets(np.tile(np.diff(bounds), N_STATES))
        entry_states = np.tile(STATES, (N_STATES * n_segments, 1))
        paths = self.repairs(
            np.tile(codes, N_STATES),
            tiled_bounds,
            entry_states,
            np.repeat(STATES, n_segments),
        )
        by_exit = np.stack(
            [np.minimum(paths.cost, _INFINITE_COST), paths.rank]
        ).reshape(2, N_STATES, n_segments, N_STATES)
        return by_exit.transpose(2, 0, 3, 1)

    def seams(
        self, transfers: Sequence[np.ndarray], entry_state: int, exit_state: int
    ) -> Iterator[tuple[int, int]]:
        """Yield each segment's entry and exit states along the best path through consecutive segments."""
        cost_to_go = [self._exit_costs[exit_state]]
        for cost, _ in transfers[:0:-1]:
            cost_to_go.append(
                np.minimum((cost + cost_to_go[-1]).min(axis=1), _INFINITE_COST)
            )
        for (cost, rank), remaining_cost in zip(transfers[:-1], reversed(cost_to_go)):
            yield entry_state, (
                entry_state := int(
                    np.lexsort((rank[entry_state], cost[entry_state] + remaining_cost))[
                        0
                    ]
                )
            )
        yield entry_state, exit_state

    def _costs_to_go(
        self, symbols: np.ndarray, bounds: np.ndarray, exit_states: np.ndarray
    ) -> np.ndarray:
        """Compute the cost-to-go for each ``[position, state]`` in one backward pass over all segments."""
        cost_to_go = np.empty((len(symbols), N_STATES), np.int64)
        segment_starts = bounds[:-1]
        positions = bounds[1:] - 1
        cost_to_go[positions] = self._exit_costs[exit_states]
        while (active := positions > segment_starts).any():
            segment_starts = segment_starts[active]
            positions = positions[active] - 1
            cost_to_go[positions] = (
                self._step_costs[symbols[positions]] + cost_to_go[positions + 1, None]
            ).min(axis=2)
        return cost_to_go

    def _optimal_arcs(
        self, symbols: np.ndarray, cost_to_go: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the source, edit and target of each optimal arc. Paths stop at segment boundaries and dead ends."""
        cost, next_state = self._arcs
        targets = (
            np.arange(len(symbols))[:, None, None] + CONSUMES
        ) * N_STATES + next_state[symbols]
        optimal = (
            cost[symbols] + cost_to_go.take(targets, mode="clip")
            == cost_to_go[..., None]
        )
        optimal[(cost_to_go >= _INFINITE_COST) | (symbols == _CUT)[:, None]] = (
            np.arange(len(EDITS)) == STOP
        )
        return *np.divmod(np.flatnonzero(optimal), len(EDITS)), targets[optimal]

    @cached_property
    def _arcs(self) -> tuple[np.ndarray, np.ndarray]:
        """Edit cost and next-state tables, both indexed by ``[symbol, state, edit]``."""
        cost = np.full((_END + 1, N_STATES, len(EDITS)), _INFINITE_COST)
        next_state = np.tile(
            np.array([STATES, STATES, *[_AFTER_EXPECTED] * 3]).T, (_END + 1, 1, 1)
        )
        cost[:_CUT, :, DELETE], cost[:_CUT, :, INSERT] = self.delete, self.insert
        cost[_END, :, INSERT], cost[_END, [START, AFTER_ASSISTANT], STOP] = (
            self.insert,
            0,
        )
        for speaker, role_initial in enumerate([*SPEAKERS, None]):
            matching_states = [
                state for state in STATES if EXPECTED_ROLES[state][0] == role_initial
            ]
            for condition, penalty in ((SOUND, 0), (TRUNCATED, self.truncated)):
                code = speaker * len(CONDITIONS) + condition
                cost[code, :, REROLE], cost[code, matching_states, KEEP] = (
                    self.rerole + penalty,
                    penalty,
                )
                if role_initial == "s":
                    cost[code, START, KEEP], next_state[code, START, KEEP] = (
                        penalty,
                        AFTER_SYSTEM,
                    )
        return cost, next_state

    @cached_property
    def _insertion_costs(self) -> np.ndarray:
        """Transition costs using only insertions, indexed by ``[from state, to state]``."""
        cost = np.full((N_STATES, N_STATES), _INFINITE_COST)
        for state, next_state in enumerate(_AFTER_EXPECTED):
            cost[state, [next_state, _AFTER_EXPECTED[next_state]]] = (
                self.insert,
                2 * self.insert,
            )
        np.fill_diagonal(cost, 0)
        return cost

    @cached_property
    def _step_costs(self) -> np.ndarray:
        """Minimum cost of any insertions plus consuming one message, indexed by ``[symbol, from state, to state]``."""
        cost, next_state = (table[..., CONSUMES == 1, None] for table in self._arcs)
        direct_cost = np.where(next_state == STATES, cost, _INFINITE_COST).min(axis=2)
        return (self._insertion_costs[None, :, :, None] + direct_cost[:, None]).min(
            axis=2
        )

    @cached_property
    def _exit_costs(self) -> np.ndarray:
        """Terminal costs at the end of a segment, indexed by ``[exit state, state]``."""
        close_cost = self._insertion_costs[:, [START, AFTER_ASSISTANT]].min(axis=1)
        return np.vstack([np.where(np.eye(N_STATES), 0, _INFINITE_COST), close_cost])


def find_lexicographic_min_paths(
    sources: np.ndarray,
    labels: np.ndarray,
    targets: np.ndarray,
    start_nodes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Find the lexicographically smallest path from each start node.

    Returns the paths' ranks and bounds, followed by their concatenated nodes and arc labels.

    Arcs must be sorted by source. Every node needs at least one outgoing arc, a node's arcs must have distinct labels,
    and the only cycles allowed are ``STOP`` self-loops. In each iteration, ``rank`` orders the arcs by the smallest
    sequence of ``span`` labels starting with each, and ``jump`` points to the node where that sequence ends.
    Appending the best sequence from that node doubles the span.
    """
    first_arcs = np.flatnonzero(np.diff(sources, prepend=-1))
    arc_ids = np.arange(len(sources))
    rank, jump, span = labels, targets, 1
    path_ids = np.arange(len(start_nodes))
    steps = np.zeros(len(start_nodes), np.int64)
    nodes = start_nodes
    while True:
        best_arcs = np.minimum.reduceat(
            rank * len(arc_ids) + arc_ids, first_arcs
        ) % len(arc_ids)
        next_nodes = jump[best_arcs[nodes]]
        if not (active := labels[best_arcs[next_nodes]] != STOP).any():
            break
        path_ids = np.append(path_ids, path_ids[active])
        steps = np.append(steps, steps[active] + span)
        nodes = np.append(nodes, next_nodes[active])
        next_arcs = best_arcs[jump]
        rank = np.unique(
            rank * (rank.max() + 1) + rank[next_arcs], return_inverse=True
        )[1]
        jump, span = jump[next_arcs], 2 * span
    order = np.lexsort((steps, path_ids))
    order = order[labels[best_arcs[nodes[order]]] != STOP]
    bounds = sizes_to_offsets(np.bincount(path_ids[order], minlength=len(start_nodes)))
    return (
        rank[best_arcs[start_nodes]],
        bounds,
        nodes[order],
        labels[best_arcs[nodes[order]]],
    )


def compose(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Compose the transfer matrices of two consecutive segments.

    A segment's audit strings are prefix-free, so the earlier segment's rank takes precedence when breaking ties.
    """
    cost = np.minimum(earlier[0][:, :, None] + later[0][None], _INFINITE_COST)
    first_rank, second_rank = (
        np.argsort(np.argsort(transfer[1])) for transfer in (earlier, later)
    )
    rank = first_rank[:, :, None] * N_STATES + second_rank[None]
    return np.array(np.divmod((cost * N_STATES**2 + rank).min(axis=1), N_STATES**2))
