"""A word list as a minimal automaton whose paths add up to each word's number."""

from __future__ import annotations

from os.path import commonprefix

import numpy as np
import pyarrow as pa


PARTS = 7


def compiled(words: list[bytes], outputs: list[bytes]) -> np.ndarray:
    """Compile distinct, sorted, non-empty words and their ids (32-bit) into one array.

    States with the same words behind them are one state, so common endings are
    stored once. An edge carries how many words of its state come before those
    behind it; the sum along a word's path is its number in the list, and under
    that number stand its ids.
    """
    states: dict[tuple, int] = {}
    behind: list[int] = []
    edges: list[tuple[int, int, int]] = []

    def closed(final: bool, ways: list[tuple[int, int]]) -> int:
        state = states.setdefault((final, *ways), len(states))
        if state == len(behind):
            before = int(final)
            for byte, target in ways:
                edges.append((state * 256 + byte, target, before))
                before += behind[target]
            behind.append(before)
        return state

    path, last = [(False, [])], b""
    for word in (*words, b""):  # the empty word closes the last path
        shared = len(commonprefix((last, word)))
        while len(path) > shared + 1:
            state = closed(*path.pop())
            path[-1][1].append((last[len(path) - 1], state))
        path += [(False, []) for _ in word[shared:]]
        path[-1] = (bool(word), path[-1][1])
        last = word
    root = closed(*path[0])
    finals = np.zeros(len(states), np.int64)
    finals[[state for key, state in states.items() if key[0]]] = 1
    keys, targets, weights = np.array(edges, np.int64).reshape(-1, 3).T
    bounds = np.cumsum([0, *(len(ids) // 4 for ids in outputs)])
    parts = [np.array([root, max(map(len, words), default=0)]), keys, targets, weights, finals, bounds, np.frombuffer(b"".join(outputs), np.uint32)]
    return np.concatenate([np.array([len(p) for p in parts], np.int64), *(p.astype(np.int64) for p in parts)])


class Lexicon:
    """Looks words up in an array of :func:`compiled`, which may be a memory-mapped file."""

    def __init__(self, stored: np.ndarray):
        (self.root, self.longest), self.keys, self.targets, self.weights, self.finals, self.bounds, self.ids = np.split(stored[PARTS:], np.cumsum(stored[: PARTS - 1]))

    def __call__(self, words: pa.Array) -> np.ndarray:
        """The number of each word, -1 for words that are not in the list. All words take each step together."""
        offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
        sizes = np.diff(offsets)
        found = np.full(len(words), -1)
        here = np.flatnonzero((sizes > 0) & (sizes <= self.longest))
        if not len(here):
            return found
        data = np.frombuffer(words.buffers()[2], np.uint8)
        state, number = np.full(len(here), self.root), np.zeros(len(here), np.int64)
        for step in range(self.longest):
            wanted = state * 256 + data[offsets[here] + step]
            edge = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            known = self.keys[edge] == wanted
            here, edge, number = here[known], edge[known], number[known]
            state, number = self.targets[edge], number + self.weights[edge]
            ended = sizes[here] == step + 1
            whole = ended & (self.finals[state] == 1)
            found[here[whole]] = number[whole]
            here, state, number = here[~ended], state[~ended], number[~ended]
            if not len(here):
                break
        return found
