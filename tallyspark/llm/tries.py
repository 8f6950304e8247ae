"""Double-array tries that follow many places of a text at once.

A node is a slot of two arrays: its child for a byte lies at ``base[node] + byte``
and names the node in ``check``.  So one step of any number of places takes two
array lookups.
"""

from __future__ import annotations

import numpy as np

END = -1


class Trie:
    """A set of byte strings, none of which begins another."""

    def __init__(self, keys: list[bytes]) -> None:
        parents, letters = _edges(sorted(keys))
        nodes = len(parents) + 1
        size = 2 * nodes + 512
        self.base = np.full(size, END, np.int32)
        self.check = np.full(size, END, np.int32)
        taken = np.zeros(size, bool)
        taken[0] = True
        starts = np.zeros(nodes, np.int64)
        children = np.bincount(parents, minlength=nodes)
        random = np.random.default_rng(0)
        largest = 256
        while largest:  # nodes with many children are placed first, while there is room
            smallest = largest // 2 + 1
            waiting = np.flatnonzero((children[parents] <= largest) & (children[parents] >= smallest))
            while len(waiting):
                owners = np.unique(parents[waiting])
                starts[owners] = random.integers(0, size - 256, len(owners))
                slots = starts[parents[waiting]] + letters[waiting]
                claim = np.full(size, END, np.int64) if len(waiting) > size // 64 else None
                if claim is not None:
                    claim[slots] = waiting
                    lost = taken[slots] | (claim[slots] != waiting)
                else:
                    _, first = np.unique(slots, return_index=True)
                    lost = np.ones(len(slots), bool)
                    lost[first] = taken[slots[first]]
                again = np.zeros(nodes, bool)
                again[parents[waiting[lost]]] = True
                repeat = again[parents[waiting]]
                taken[slots[~repeat]] = True
                waiting = waiting[repeat]
            largest //= 2
        places = np.concatenate([[0], starts[parents] + letters]).astype(np.int64)
        self.check[places[1:]] = places[parents]
        self.base[places[children > 0]] = starts[children > 0]

    def root(self, prefix: bytes) -> int:
        """The node that ``prefix`` leads to, or -1."""
        node = 0
        for byte in prefix:
            following = self.base[node] + byte if self.base[node] != END else END
            if following == END or self.check[following] != node:
                return END
            node = int(following)
        return node

    def found(self, text: np.ndarray, places: np.ndarray, node: int) -> np.ndarray:
        """For each place of the text, whether a string of the set begins there, read on from ``node``."""
        result = np.zeros(len(places), bool)
        if node == END:
            return result
        if self.base[node] == END:
            return ~result
        active, position, state = np.arange(len(places)), places, np.full(len(places), node, np.int32)
        while len(active):
            following = self.base[state] + text[position]
            right = self.check[following] == state
            active, position, state = active[right], position[right] + 1, following[right]
            ended = self.base[state] == END
            result[active[ended]] = True
            going = ~ended & (position < len(text))
            active, position, state = active[going], position[going], state[going]
        return result


def _edges(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Parent and letter of each node but the root, numbered from 1 by depth."""
    lengths = np.fromiter(map(len, keys), np.int64, len(keys))
    begins = np.cumsum(lengths) - lengths
    text = np.frombuffer(b"".join(keys), np.uint8).astype(np.int64)
    node = np.zeros(len(keys), np.int64)
    parents, letters, depth, count = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0, 1
    active = np.flatnonzero(lengths > 0)
    while len(active):
        letter = text[begins[active] + depth]
        new = np.ones(len(active), bool)
        new[1:] = (node[active][1:] != node[active][:-1]) | (letter[1:] != letter[:-1])
        parents.append(node[active][new])
        letters.append(letter[new])
        node[active] = count + np.cumsum(new) - 1
        count += int(new.sum())
        depth += 1
        active = active[lengths[active] > depth]
    return np.concatenate(parents), np.concatenate(letters)
