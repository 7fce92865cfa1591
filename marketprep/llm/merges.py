"""Byte-pair segmentation as a constraint on neighbouring tokens.

A sequence of tokens is the byte-pair encoding of its text exactly when every
two neighbours are the encoding of their own concatenation.  The last token
of each prefix can therefore be found from shorter prefixes alone, in time
linear in the text, without replaying merges over the whole of it.
"""

from __future__ import annotations

from collections.abc import Callable
from math import inf

import numpy as np

from marketprep.llm.repeats import MIX

#: Token pairs whose compatibility is remembered per Python worker.
PAIR_MEMORY = 1_000_000
#: Pairs of tokens in the table of recent pairs, as a power of two.
PAIR_BITS = 20
#: An edge symbol of a token, then the symbols it grows into, each with the
#: rank of the merge that ends it (infinite for the token itself).
Edge = list[tuple[str, float]]


class PairMerges:
    """Merge rules: ``rank(a, b)`` is the priority of joining two tokens
    (lowest first, leftmost on ties), or infinite if they never join.

    A token must rank after the tokens that it can be made of, as it does in
    every trained vocabulary; tokens made of ``tied`` characters only, which
    may share one rank, are merged step by step instead.
    """

    def __init__(self, rank: Callable[[str, str], float], symbols: Callable[[str], list[str]] = list, tied: str = ""):
        self.rank = rank
        self.symbols = symbols
        self.tied = tied
        self._edges: dict[str, tuple[Edge, Edge] | None] = {}
        self._fits: dict[tuple[str, str], bool] = {}

    def merge(self, parts: list[str]) -> tuple[list[str], Edge, Edge]:
        """Replay the merges over a few symbols; also returns how the first
        and the last symbol grew."""
        parts, first, last = list(parts), [], []
        while len(parts) > 1:
            rank, i = min((self.rank(parts[i], parts[i + 1]), i) for i in range(len(parts) - 1))
            if rank == inf:
                break
            if i == 0:
                first.append((parts[0], rank))
            if i == len(parts) - 2:
                last.append((parts[-1], rank))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts, [*first, (parts[0], inf)], [*last, (parts[-1], inf)]

    def edges(self, token: str) -> tuple[Edge, Edge] | None:
        """How both edges of a token grow, or None if merging never makes it."""
        if token not in self._edges:
            parts, first, last = self.merge(self.symbols(token))
            self._edges[token] = (first, last) if parts == [token] else None
        return self._edges[token]

    def fits(self, left: str, right: str) -> bool:
        """Whether ``right`` can follow ``left`` ('' at the start) in an encoding."""
        known = self._fits.get((left, right))
        if known is None:
            if len(self._fits) >= PAIR_MEMORY:
                self._fits.clear()
            known = self._fits[left, right] = self._check(left, right)
        return known

    def _check(self, left: str, right: str) -> bool:
        after = self.edges(right)
        if after is None or not left:
            return after is not None
        before = self.edges(left)
        if before is None:
            return False
        if self.tied and not (left.strip(self.tied) and right.strip(self.tied)):
            return self.merge([*self.symbols(left), *self.symbols(right)])[0] == [left, right]
        # Both tokens grow towards their full length in order of rank; they
        # stay apart unless their facing symbols merge before either grows.
        ours, theirs = iter(before[1]), iter(after[0])
        (x, x_ends), (y, y_ends) = next(ours), next(theirs)
        while True:
            across = self.rank(x, y)
            if across < x_ends and across <= y_ends and across < inf:
                return False
            if x_ends == y_ends == inf:
                return True
            if x_ends <= y_ends:
                x, x_ends = next(ours)
            else:
                y, y_ends = next(theirs)


class RecentPairs:
    """``PairMerges.fits`` for arrays of tokens, given by their places in ``names``."""

    def __init__(self, merges: PairMerges, names: list[str]):
        self.merges, self.names = merges, names
        self.keys = np.full(1 << PAIR_BITS, -1)
        self.answers = np.zeros(1 << PAIR_BITS, bool)

    def fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether tokens may follow others, looked up in a table of recent pairs."""
        keys = left * len(self.names) + right
        slots = (keys.astype(np.uint64) * MIX >> np.uint64(64 - PAIR_BITS)).astype(np.int64)
        found, missing = self.answers[slots], self.keys[slots] != keys
        if missing.any():
            new, place = np.unique(keys[missing], return_inverse=True)
            pairs = zip(*(x.tolist() for x in np.divmod(new, len(self.names))), strict=True)
            fits = np.array([self.merges.fits(self.names[a], self.names[b]) for a, b in pairs])
            found[missing] = fits[place]
            # Of pairs that share a slot the last stays, in both tables alike.
            slots = (new.astype(np.uint64) * MIX >> np.uint64(64 - PAIR_BITS)).astype(np.int64)
            slots, last = np.unique(slots[::-1], return_index=True)
            self.keys[slots], self.answers[slots] = new[::-1][last], fits[::-1][last]
        return found
