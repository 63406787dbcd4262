"""Deterministic weighted finite-state transducers with additive path weights, and their composition."""

from collections.abc import Callable, Hashable, Iterable
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition with its target state, output symbol and weight."""

    target: Hashable
    output: int
    weight: float = 0.0


class Transducer(NamedTuple):
    """A transition table indexed as ``arcs[state][symbol]``. State 0 is the start state, and every state is final."""

    arcs: list[list[Arc]]

    @classmethod
    def of(
        cls,
        start_state: Hashable,
        transition_fn: Callable[[Hashable, int], Arc],
        alphabet: Iterable[int],
    ) -> "Transducer":
        """Build a transducer by evaluating ``transition_fn`` on every state reachable from ``start_state``."""
        states = [start_state]
        state_ids = {start_state: 0}
        arcs = []
        for state in states:
            outgoing_arcs = [transition_fn(state, symbol) for symbol in alphabet]
            for arc in outgoing_arcs:
                if arc.target not in state_ids:
                    state_ids[arc.target] = len(states)
                    states.append(arc.target)
            arcs.append(
                [
                    Arc(state_ids[arc.target], int(arc.output), arc.weight)
                    for arc in outgoing_arcs
                ]
            )
        return cls(arcs)

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that feeds this one's output into ``other`` and sums their weights."""

        def composed_transition(states: tuple[int, int], symbol: int) -> Arc:
            first_arc = self.arcs[states[0]][symbol]
            second_arc = other.arcs[states[1]][first_arc.output]
            return Arc(
                (first_arc.target, second_arc.target),
                second_arc.output,
                first_arc.weight + second_arc.weight,
            )

        return Transducer.of((0, 0), composed_transition, range(len(self.arcs[0])))

    def weigh(self, symbols: Iterable[int]) -> float:
        """Return the total weight of the path that consumes ``symbols``."""
        state, total = 0, 0.0
        for symbol in symbols:
            state, _, weight = self.arcs[state][symbol]
            total += weight
        return total
