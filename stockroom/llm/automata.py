"""Deterministic automata that look for several regular expressions at once.

Patterns may use literals, classes, groups, alternatives, repeats and ``(?i:...)``;
all must match ASCII text.  :func:`compile_patterns` turns them into one transition
array that reads each byte once, whatever the number of patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as op
from re import _parser

import numpy as np

Edge = tuple[int, frozenset | None, int]  # from, bytes (None: no byte is read), to


def _byte_set(items, fold: bool) -> frozenset:
    found: set[int] = set()
    for kind, value in items:
        if kind is op.LITERAL:
            found.add(value)
        elif kind is op.RANGE:
            found.update(range(value[0], value[1] + 1))
        else:
            raise ValueError(f"not supported in a class: {kind}")
    if max(found) > 127:
        raise ValueError("patterns must be ASCII")
    if fold:
        found |= {ord(c) for b in found for c in (chr(b).lower(), chr(b).upper())}
    return frozenset(found)


def _edges(tokens, at: int, edges: list[Edge], fresh: Iterator[int], fold: bool = False) -> int:
    """Add the edges that read ``tokens`` from state ``at``; returns the state reached."""
    for kind, value in tokens:
        if kind in (op.LITERAL, op.IN):
            end = next(fresh)
            edges.append((at, _byte_set([(kind, value)] if kind is op.LITERAL else value, fold), end))
            at = end
        elif kind is op.SUBPATTERN:
            _, flags, _, inner = value
            at = _edges(inner, at, edges, fresh, fold or bool(flags & re.IGNORECASE))
        elif kind is op.BRANCH:
            end = next(fresh)
            for branch in value[1]:
                edges.append((_edges(branch, at, edges, fresh, fold), None, end))
            at = end
        elif kind is op.MAX_REPEAT:
            least, most, inner = value
            for _ in range(least):
                at = _edges(inner, at, edges, fresh, fold)
            if most is op.MAXREPEAT:
                loop, end = next(fresh), next(fresh)
                edges += [(at, None, loop), (_edges(inner, loop, edges, fresh, fold), None, loop), (loop, None, end)]
                at = end
            else:
                end = next(fresh)
                for _ in range(most - least):
                    edges.append((at, None, end))
                    at = _edges(inner, at, edges, fresh, fold)
                edges.append((at, None, end))
                at = end
        else:
            raise ValueError(f"not supported in a pattern: {kind}")
    return at


@dataclass(frozen=True)
class Automaton:
    """Transition array of a minimal automaton.

    A state is its offset in ``table``; reading a byte leads to
    ``table[state + classes[byte]]``.  States from ``accepting`` on end a match of the
    patterns in ``ends[state]``; from ``dead`` nothing can match any more.
    """

    table: list[int]
    classes: bytes
    start: int
    accepting: int
    ends: dict[int, tuple[int, ...]]
    dead: int


def _determine(edges: list[Edge], starts: set[int], ends: dict[int, int], anywhere: bool) -> Automaton:
    """Subset construction and minimisation; ``anywhere``: a match may begin at any byte."""
    sets = sorted({s for _, s, _ in edges if s}, key=sorted)
    kinds: dict[tuple, int] = {}
    classes = bytes(kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256))
    sample = [classes.index(k) for k in range(len(kinds))]
    silent: dict[int, list[int]] = {}
    reading: dict[int, list[tuple[frozenset, int]]] = {}
    for at, read, to in edges:
        if read is None:
            silent.setdefault(at, []).append(to)
        else:
            reading.setdefault(at, []).append((read, to))

    def closed(states: set[int]) -> frozenset:
        todo, seen = list(states), set(states)
        while todo:
            for to in silent.get(todo.pop(), ()):
                if to not in seen:
                    seen.add(to)
                    todo.append(to)
        return frozenset(s for s in seen if s in reading or s in ends)

    first = closed(starts)
    number, order, rows = {first: 0}, [first], []
    for states in order:
        row = []
        for byte in sample:
            to = {t for s in states for read, t in reading.get(s, ()) if byte in read}
            after = closed(to | starts if anywhere else to)
            if after not in number:
                number[after] = len(order)
                order.append(after)
            row.append(number[after])
        rows.append(row)
    table = np.array(rows)
    accepts = [tuple(sorted({ends[s] for s in states if s in ends})) for states in order]
    # States are equal if they end the same patterns and lead to equal states.
    labels = {a: i for i, a in enumerate(sorted(set(accepts), key=lambda a: (len(a), a)))}
    block = np.array([labels[a] for a in accepts])
    while True:
        _, finer = np.unique(np.column_stack([block, block[table]]), axis=0, return_inverse=True)
        finer = finer.ravel()
        if finer.max() == block.max():
            break
        block = finer
    _, chosen = np.unique(finer, return_index=True)
    ranked = sorted(chosen, key=lambda s: bool(accepts[s]))  # accepting states come last
    place = {finer[s]: i * len(kinds) for i, s in enumerate(ranked)}
    flat = [place[finer[t]] for s in ranked for t in table[s]]
    own = {place[finer[s]]: accepts[s] for s in ranked if accepts[s]}
    dead = next((place[finer[s]] for s in ranked if not accepts[s] and all(finer[table[s]] == finer[s])), -1)
    return Automaton(flat, classes, place[finer[0]], min(own, default=len(flat)), own, dead)


@dataclass(frozen=True)
class Scanner:
    """One automaton that finds where a match of any pattern ends, and two for each
    pattern that lead back to its start and on to its farthest end."""

    search: Automaton
    back: list[Automaton]
    ahead: list[Automaton]

    def spans(self, data: bytes) -> list[tuple[int, int, int]]:
        """Pattern number, start and end (exclusive) of the matches in ``data``.

        Matches of one pattern do not overlap: the one completed first is taken from
        its earliest start to its farthest end, and the search goes on behind it.
        """
        table, accepting, ends, state = self.search.table, self.search.accepting, self.search.ends, self.search.start
        found, behind = [], [0] * len(self.ahead)
        for at, kind in enumerate(data.translate(self.search.classes)):
            state = table[state + kind]
            if state >= accepting:
                for pattern in ends[state]:
                    if at >= behind[pattern]:
                        start = _last(self.back[pattern], data, at, behind[pattern] - 1, -1)
                        if start is not None:
                            end = _last(self.ahead[pattern], data, start, len(data), 1) + 1
                            found.append((pattern, start, end))
                            behind[pattern] = end
        return found


def _last(automaton: Automaton, data: bytes, at: int, stop: int, step: int) -> int | None:
    """The last place at which ``automaton``, reading from ``at`` to before ``stop``, accepts."""
    table, classes, state, last = automaton.table, automaton.classes, automaton.start, None
    for place in range(at, stop, step):
        state = table[state + classes[data[place]]]
        if state >= automaton.accepting:
            last = place
        elif state == automaton.dead:
            break
    return last


def compile_patterns(patterns: list[str]) -> Scanner:
    """A scanner for ``patterns``; none may match the empty text."""
    fresh, edges, starts, ends, back, ahead = iter(range(1 << 30)), [], set(), {}, [], []
    for number, pattern in enumerate(patterns):
        own: list[Edge] = []
        start = next(fresh)
        end = _edges(_parser.parse(pattern), start, own, fresh)
        edges += own
        starts.add(start)
        ends[end] = number
        ahead.append(_determine(own, {start}, {end: number}, anywhere=False))
        back.append(_determine([(to, read, at) for at, read, to in own], {end}, {start: number}, anywhere=False))
    return Scanner(_determine(edges, starts, ends, anywhere=True), back, ahead)
