"""Sorted runs of strings that remember common prefixes: front coding and merging."""

from __future__ import annotations

from collections.abc import Iterator, Sequence


def common_prefix(a: bytes, b: bytes, start: int = 0) -> int:
    """Length of the common prefix of two strings known to agree on the first ``start`` bytes."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[start:n], "big") ^ int.from_bytes(b[start:n], "big")
    return n - (differ.bit_length() + 7) // 8


def front_code(strings: Sequence[bytes]) -> tuple[list[int], list[bytes]]:
    """Of each string in a sorted run: how much it shares with the one before, and the rest."""
    shared = [0, *map(common_prefix, strings, strings[1:])][: len(strings)]
    return shared, [s[n:] for s, n in zip(strings, shared)]


def front_decode(shared: Sequence[int], rests: Sequence[bytes]) -> list[bytes]:
    strings, last = [], b""
    for n, rest in zip(shared, rests):
        last = last[:n] + rest
        strings.append(last)
    return strings


def merge_runs(runs: Sequence[tuple[Sequence[int], Sequence[bytes]]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted runs, each given by its shared prefix lengths and its strings.

    Yields ``(run, place in the run, prefix shared with the string before it in the merged order)``.
    A loser tree holds one string per run. Each loser is kept with the prefix it shares with the
    string that beat it, so the string that shares more with the last one out is the smaller, and
    bytes are compared only from where two such prefixes are equally long.
    """
    runs = [r for r in enumerate(runs) if r[1][1]]
    if not runs:
        return
    size = 1 << (len(runs) - 1).bit_length()
    place = [0] * len(runs)
    # Strings still to come from each leaf; None stands for an exhausted run, which loses to all.
    heads: list[bytes | None] = [strings[0] for _, (_, strings) in runs] + [None] * (size - len(runs))
    losers, prefixes = [-1] * size, [0] * size

    def play(leaf: int, shared: int, node: int, filling: bool) -> tuple[int, int]:
        while node:
            other = losers[node]
            if other < 0 and filling:
                losers[node], prefixes[node] = leaf, shared
                return -1, 0
            theirs = prefixes[node]
            mine, head = heads[leaf], heads[other]
            if head is not None and (mine is None or theirs > shared):
                losers[node], prefixes[node] = leaf, shared
                leaf, shared = other, theirs
            elif head is not None and theirs == shared:
                both = common_prefix(mine, head, shared)
                if head[both:] < mine[both:]:
                    losers[node] = leaf
                    leaf = other
                prefixes[node] = both
            node >>= 1
        return leaf, shared

    for leaf in range(size):
        winner, shared = play(leaf, 0, (leaf + size) >> 1, True)
        if winner >= 0:
            break
    while heads[winner] is not None:
        run, (lengths, strings) = runs[winner]
        at = place[winner]
        yield run, at, shared
        place[winner] = at = at + 1
        if at < len(strings):
            heads[winner], shared = strings[at], lengths[at]
        else:
            heads[winner], shared = None, 0
        winner, shared = play(winner, shared, (winner + size) >> 1, False)
