"""Finds strings of a fixed length that start at several places, by sorting the places by what follows them.

The sort is deep and shallow: a multikey quicksort over characters of eight bytes
orders the places to a shallow depth. Groups that still agree there have long common
prefixes, on which it would waste its time, and are ordered by blind tries. A trie
stores only the depths at which its strings differ; a new string follows those blindly
to some leaf and is compared with that one alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SYMBOL = 8  # bytes
SHALLOW = 4 * SYMBOL


def shallow_groups(text: bytes, starts: np.ndarray) -> Iterator[list[int]]:
    """Groups of two or more places in `text` that are followed by the same `SHALLOW` bytes, in order."""
    symbols = np.ndarray(len(text) - SYMBOL + 1, ">u8", text, strides=(1,))
    group = np.zeros(len(starts), np.int64)
    for depth in range(0, SHALLOW, SYMBOL):
        rank = np.unique(symbols[starts + depth], return_inverse=True)[1]
        key = group * (len(starts) + 1) + rank
        order = np.argsort(key)
        key, starts = key[order], starts[order]
        first = np.append(True, key[1:] != key[:-1])
        alone = first & np.append(first[1:], True)
        starts, group = starts[~alone], np.cumsum(first[~alone])
        if not len(starts):
            return
    for part in np.split(starts, np.flatnonzero(np.diff(group)) + 1):
        yield part.tolist()


def trie_leaves(text: bytes, starts: list[int], length: int) -> Iterator[list[int]]:
    """The places of `starts` (followed by equal `SHALLOW` bytes), those followed by the same `length` bytes together."""
    root, leaves = [starts[0]], []
    leaves.append(root)
    for start in starts[1:]:
        node = root
        while type(node) is tuple:  # (depth, children by byte); a leaf is a list of places
            node = node[1].get(text[start + node[0]]) or next(iter(node[1].values()))
        own, other = text[start:start + length], text[node[0]:node[0] + length]
        if own == other:
            node.append(start)
            continue
        differ = int.from_bytes(own) ^ int.from_bytes(other)
        depth = length - (differ.bit_length() + 7) // 8
        above, node = None, root
        while type(node) is tuple and node[0] < depth:
            above, node = node, node[1][own[node[0]]]
        leaf = [start]
        leaves.append(leaf)
        if type(node) is tuple and node[0] == depth:
            node[1][own[depth]] = leaf
        else:
            branch = (depth, {other[depth]: node, own[depth]: leaf})
            if above:
                above[1][own[above[0]]] = branch
            else:
                root = branch
    return iter(leaves)


def repeated_starts(text: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """Those of `starts` whose next `length` bytes of `text` also follow another of them."""
    found = [leaf for group in shallow_groups(text, starts) for leaf in trie_leaves(text, group, length) if len(leaf) > 1]
    return np.fromiter((x for leaf in found for x in leaf), np.int64)
