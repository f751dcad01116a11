"""Order strings with long common prefixes: deep-shallow sorting.

The first characters are sorted by multikey quicksort, which looks at each
character once.  Strings that still agree at a shallow depth usually agree for
hundreds of characters more.  A blind trie orders those: it stores only where
strings part, so each one is compared in full with a single other one.
"""

from __future__ import annotations

import random

#: Characters that quicksort looks at before a trie takes over.
SHALLOW = 16


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def at(text: bytes, depth: int) -> int:
    """The character at ``depth``; -1 beyond the end, so that prefixes come first."""
    return text[depth] if depth < len(text) else -1


def ordered(texts: list[bytes], depth: int = 0) -> list[int]:
    """Positions of ``texts`` in their order, when all agree on the first ``depth`` characters."""
    out: list[int] = []
    work = [(list(range(len(texts))), depth)]
    while work:
        group, level = work.pop()
        if len(group) < 2:
            out += group
        elif level >= depth + SHALLOW:
            out += trie_order(texts, group)
        else:
            pivot = at(texts[random.choice(group)], level)
            less, same, more = [], [], []
            for i in group:
                char = at(texts[i], level)
                (same if char == pivot else less if char < pivot else more).append(i)
            # Equal strings that have ended need no further look.
            work += [(more, level), (same, level + 1 if pivot >= 0 else depth + SHALLOW), (less, level)]
    return out


def trie_order(texts: list[bytes], group: list[int]) -> list[int]:
    """Order ``group`` with a blind trie: inner nodes are [depth, {character: child}], leaves lists of positions."""
    root: list | tuple = (group[0],)
    for i in group[1:]:
        text, node = texts[i], root
        while isinstance(node, list):  # blindly down to some leaf
            node = node[1].get(at(text, node[0])) or next(iter(node[1].values()))
        other = texts[node[0]]
        depth = common_prefix(text, other)
        parent, branch, node = None, 0, root
        while isinstance(node, list) and node[0] < depth:
            parent, branch = node, at(text, node[0])
            node = node[1][branch]
        if isinstance(node, list) and node[0] == depth:
            known = node[1].get(at(text, depth))
            node[1][at(text, depth)] = (*known, i) if known else (i,)
            continue
        if depth == len(text) == len(other):
            new = (*node, i)
        else:
            new = [depth, {at(other, depth): node, at(text, depth): (i,)}]
        if parent:
            parent[1][branch] = new
        else:
            root = new
    out, work = [], [root]
    while work:
        node = work.pop()
        if isinstance(node, list):
            work += [child for _, child in sorted(node[1].items(), key=lambda x: -x[0])]
        else:
            out += node
    return out
