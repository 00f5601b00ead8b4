"""Deep-shallow sorting of suffixes, cut off at a fixed length.

A multikey quicksort orders suffixes to a shallow depth, eight bytes at a time: suffixes are
partitioned by their next eight bytes, and those that are equal go eight bytes deeper. Groups that
are still together at that depth have long common prefixes, which would cost a sort most. They go
into blind tries, which hold only the places where suffixes branch, so that each suffix is
compared with one other in full.
"""

from __future__ import annotations

import numpy as np

SYMBOL = 8


def _symbols(data: np.ndarray) -> np.ndarray:
    """For each position, the eight bytes from there on as one number."""
    padded = np.concatenate([data, np.zeros(2 * SYMBOL, np.uint8)])
    symbols = np.zeros(len(data) + SYMBOL, np.uint64)
    for shift in range(SYMBOL):
        part = padded[shift : shift + (len(padded) - shift) // SYMBOL * SYMBOL].view(">u8")
        symbols[shift::SYMBOL] = part[: len(symbols[shift::SYMBOL])]
    return symbols


def _shallow(symbols: np.ndarray, at: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes by their first ``depth`` bytes, and a number for each group of equals."""
    order = np.argsort(symbols[at], kind="stable")
    group = np.zeros(len(at), np.int64)
    group[1:] = np.cumsum(symbols[at[order]][1:] != symbols[at[order]][:-1])
    for deep in range(SYMBOL, depth, SYMBOL):
        alone = np.bincount(group)[group] == 1
        rest = np.flatnonzero(~alone)
        if not len(rest):
            break
        here = symbols[at[order[rest]] + deep]
        finer = np.lexsort((here, group[rest]))
        order[rest], here = order[rest][finer], here[finer]
        split = np.ones(len(at), bool)
        split[1:] = group[1:] != group[:-1]
        split[rest[1:]] |= here[1:] != here[:-1]
        group = np.cumsum(split) - 1
    return order, group


class BlindTrie:
    """A trie that stores branching depths and bytes only; its leaves hold equal strings."""

    def __init__(self, text: bytes, member: int):
        self.root: tuple = (text, [member])

    def insert(self, text: bytes, member: int) -> None:
        node = self.root
        while isinstance(node[1], dict):
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        seen = node[0]
        if seen == text:
            node[1].append(member)
            return
        depth = next(i for i, (a, b) in enumerate(zip(seen, text, strict=True)) if a != b)
        parent, node = None, self.root
        while isinstance(node[1], dict) and node[0] < depth:
            parent, node = node, node[1][text[node[0]]]
        leaf = (text, [member])
        if isinstance(node[1], dict) and node[0] == depth:
            node[1][text[depth]] = leaf
            return
        branch = (depth, {seen[depth]: node, text[depth]: leaf})
        if parent is None:
            self.root = branch
        else:
            parent[1][text[parent[0]]] = branch

    def leaves(self):
        """Groups of equal strings in order."""
        open_nodes = [self.root]
        while open_nodes:
            node = open_nodes.pop()
            if isinstance(node[1], dict):
                open_nodes += [node[1][byte] for byte in sorted(node[1], reverse=True)]
            else:
                yield node[1]


def sort_suffixes(data: np.ndarray, at: np.ndarray, length: int, depth: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Order the suffixes of ``data`` that begin ``at`` by their first ``length`` bytes.

    Every suffix must have ``length`` bytes. Returns the order, and for each suffix in that order the
    number of its group of equals.
    """
    depth = min(depth, length // SYMBOL * SYMBOL)
    if not len(at):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    order, group = _shallow(_symbols(data), at, depth)
    if depth == length:
        return order, group
    tails = np.lib.stride_tricks.sliding_window_view(data, length - depth)[at[order] + depth]
    begin = np.flatnonzero(np.diff(group, prepend=-1))
    # A group whose tails are all the same needs no trie.
    differs = (tails != tails[begin[group]]).any(axis=1)
    mixed = np.unique(group[differs])
    ends = np.append(begin[1:], len(at))
    split = np.zeros(len(at), bool)
    split[begin] = True
    texts = np.ascontiguousarray(tails).view(f"V{length - depth}").ravel()
    for first, end in zip(begin[mixed], ends[mixed], strict=True):
        members = [x.tobytes() for x in texts[first:end]]
        trie = BlindTrie(members[0], 0)
        for i, text in enumerate(members[1:], 1):
            trie.insert(text, i)
        moved, place = order[first:end].copy(), first
        for leaf in trie.leaves():
            split[place] = True
            order[place : place + len(leaf)] = moved[leaf]
            place += len(leaf)
    return order, np.cumsum(split) - 1
