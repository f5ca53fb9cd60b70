"""Deterministic weighted finite-state transducers and their composition.

An arc's weight is a set of named cues, and the weight of a path is their union. Numeric cue weights
are stored separately from the transducer so that they can be learned.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

State = Hashable
Symbol = Hashable


class Arc(NamedTuple):
    target: State
    output: Symbol
    cues: frozenset[str] = frozenset()


@dataclass(frozen=True)
class Transducer:
    """A transition table ``arcs[state][symbol]`` over a full alphabet. States are numbered from 0, the start state."""

    arcs: tuple[dict[Symbol, Arc], ...]

    @classmethod
    def explore(
        cls,
        alphabet: Iterable[Symbol],
        start: State,
        transition: Callable[[State, Symbol], Arc],
    ) -> Transducer:
        """Build a transducer from the states reachable from ``start`` via ``transition``."""
        states, state_ids, table = [start], {start: 0}, []
        for state in states:
            arcs = {symbol: transition(state, symbol) for symbol in alphabet}
            for arc in arcs.values():
                if arc.target not in state_ids:
                    state_ids[arc.target] = len(states)
                    states.append(arc.target)
            table.append(
                {
                    symbol: arc._replace(target=state_ids[arc.target])
                    for symbol, arc in arcs.items()
                }
            )
        return cls(tuple(table))

    def compose(self, other: Transducer) -> Transducer:
        """Return a transducer equivalent to feeding this transducer's output into ``other``."""

        def transition(states: tuple[int, int], symbol: Symbol) -> Arc:
            inner = self.arcs[states[0]][symbol]
            outer = other.arcs[states[1]][inner.output]
            return Arc(
                (inner.target, outer.target), outer.output, inner.cues | outer.cues
            )

        return Transducer.explore(self.arcs[0], (0, 0), transition)

    def run(self, symbols: Iterable[Symbol]) -> list[Arc]:
        """Return the arcs traversed while consuming ``symbols``."""
        path, state = [], 0
        for symbol in symbols:
            path.append(self.arcs[state][symbol])
            state = path[-1].target
        return path
