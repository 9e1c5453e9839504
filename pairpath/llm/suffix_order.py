"""Deep-shallow string sorting: multikey quicksort on the first bytes, then blind tries for long common prefixes."""

from __future__ import annotations

SHALLOW_DEPTH = 8
ENDED = -1  # sorts before every byte


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    a, b = a[:n], b[:n]
    return n if a == b else n - ((int.from_bytes(a) ^ int.from_bytes(b)).bit_length() + 7) // 8


def _byte(s: bytes, at: int) -> int:
    return s[at] if at < len(s) else ENDED


class BlindTrie:
    """A trie that stores only its branching depths; a string is compared in full with one leaf per insertion.

    An inner node is ``[depth, children by byte]``, a leaf a tuple of equal strings' numbers.
    """

    def __init__(self, strings: list[bytes]):
        self.strings, self.root = strings, None

    def insert(self, item: int) -> None:
        s = self.strings[item]
        if self.root is None:
            self.root = (item,)
            return
        node = self.root
        while isinstance(node, list):
            node = node[1].get(_byte(s, node[0])) or next(iter(node[1].values()))
        near = self.strings[node[0]]
        shared = common_prefix(s, near)
        above, branch, node = None, None, self.root
        while isinstance(node, list) and node[0] < shared:
            above, branch = node, _byte(s, node[0])
            node = node[1][branch]
        if isinstance(node, list) and node[0] == shared and (new := _byte(s, shared)) not in node[1]:
            node[1][new] = (item,)
            return
        if len(s) == len(near) == shared:
            while isinstance(node, list):
                above, branch = node, _byte(s, node[0])
                node = node[1][branch]
            node = (*node, item) if len(node) < 2 else (node[0], item, *node[1:])
        else:
            node = [shared, {_byte(near, shared): node, _byte(s, shared): (item,)}]
        if above is None:
            self.root = node
        else:
            above[1][branch] = node

    def walk(self, shared: int) -> list[tuple[int, int]]:
        """``(item, common prefix with the one before)`` in sorted order; the first has ``shared``."""
        out, stack = [], [(self.root, shared)]
        while stack:
            node, before = stack.pop()
            if isinstance(node, list):
                first, *rest = sorted(node[1])
                stack += [(node[1][b], node[0]) for b in reversed(rest)]
                stack.append((node[1][first], before))
            else:
                out.append((node[0], before))
                out += [(i, len(self.strings[i])) for i in node[1:]]
        return out


def sort_strings(strings: list[bytes]) -> list[tuple[int, int]]:
    """Numbers of the strings in byte order, each with its common prefix with the one before (0 for the first)."""
    out, stack = [], [(list(range(len(strings))), 0, 0)]
    while stack:
        items, depth, shared = stack.pop()
        if len(items) == 1:
            out.append((items[0], shared))
        elif depth >= SHALLOW_DEPTH:
            trie = BlindTrie(strings)
            for i in items:
                trie.insert(i)
            out += trie.walk(shared)
        elif items:
            pivot = _byte(strings[items[len(items) // 2]], depth)
            less, same, more = [], [], []
            for i in items:
                b = _byte(strings[i], depth)
                (same if b == pivot else less if b < pivot else more).append(i)
            parts = []
            for part, deeper in ((less, depth), (same, depth + 1), (more, depth)):
                if part and part is same and pivot == ENDED:
                    parts += [([i], depth, depth) for i in part]  # equal strings
                elif part:
                    parts.append((part, deeper, depth))
            parts[0] = (*parts[0][:2], shared)
            stack += reversed(parts)
    return out
