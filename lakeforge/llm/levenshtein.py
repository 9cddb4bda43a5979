"""A lexicon trie intersected with a Levenshtein automaton, as one table of transitions."""

from __future__ import annotations

import numpy as np

NONE, FUZZY, EXACT = 0, 1, 2


class FuzzyLexicon:
    """Recognises words that are in a lexicon or one edit away from a long enough entry.

    A state is the set of trie nodes reachable with the letters read so far,
    each with its least number of edits (0 or 1). The states that occur are
    numbered once; then words are read through a plain table, all at the same
    time. Edits are insertions, deletions and substitutions of one byte. Entries
    that end in ``*`` also accept every continuation, without edits.
    """

    def __init__(self, terms: list[str], least_fuzzy: int = 5) -> None:
        nodes: list[dict[int, int]] = [{}]
        final: dict[int, tuple[bool, bool]] = {}
        for term in terms:
            node, raw = 0, term.rstrip("*").encode()
            for byte in raw:
                if byte not in nodes[node]:
                    nodes[node][byte] = len(nodes)
                    nodes.append({})
                node = nodes[node][byte]
            prefix, fuzzy = final.get(node, (False, False))
            final[node] = prefix or term.endswith("*"), fuzzy or (not term.endswith("*") and len(raw) >= least_fuzzy)
        letters = sorted({byte for node in nodes for byte in node})
        self.letter = np.zeros(256, np.int32)
        self.letter[letters] = np.arange(1, len(letters) + 1)

        def close(state: dict[int, int]) -> frozenset:
            for node, edits in list(state.items()):
                if edits == 0:
                    for child in nodes[node].values():  # a letter of the entry is missing
                        state.setdefault(child, 1)
            return frozenset(state.items())

        def step(state: frozenset, byte: int | None) -> frozenset:
            after: dict[int, int] = {}
            for node, edits in sorted(state, key=lambda x: x[1]):
                if node < 0:
                    after[-1] = 0
                    continue
                child = nodes[node].get(byte) if byte is not None else None
                if child is not None:
                    after[child] = min(edits, after.get(child, 1))
                    if edits == 0 and final.get(child, (False, False))[0]:
                        after[-1] = 0
                if edits == 0:
                    for other in (node, *nodes[node].values()):  # an extra or another letter
                        after.setdefault(other, 1)
            return frozenset({(-1, 0)}) if -1 in after else close(after)

        start = close({0: 0})
        number, queue, table = {frozenset(): 0, start: 1}, [frozenset(), start], []
        for state in queue:
            row = []
            for byte in (None, *letters):
                after = step(state, byte)
                if after not in number:
                    number[after] = len(queue)
                    queue.append(after)
                row.append(number[after])
            table.append(row)
        self.table = np.array(table, np.int32)
        self.accepts = np.array([self._verdict(state, final) for state in queue], np.int8)

    @staticmethod
    def _verdict(state: frozenset, final: dict[int, tuple[bool, bool]]) -> int:
        edits = dict(state)
        if -1 in edits or any(e == 0 and n in final for n, e in edits.items()):
            return EXACT
        return FUZZY if any(final.get(n, (False, False))[1] for n in edits) else NONE

    def match(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """``EXACT``, ``FUZZY`` or ``NONE`` for every word, given as byte ranges of lower-case text."""
        state, open_, at = np.ones(len(starts), np.int32), np.arange(len(starts)), starts.copy()
        while len(open_):
            state[open_] = self.table[state[open_], self.letter[data[at[open_]]]]
            at[open_] += 1
            open_ = open_[(at[open_] < ends[open_]) & (state[open_] > 0)]
        return self.accepts[state]
