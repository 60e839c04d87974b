"""Re-Pair: grammar compression of token sequences by repeated pair replacement.

The most frequent pairs of neighbouring symbols are replaced by new symbols, round after
round.  The result is a shorter sequence and a rule (left, right) for each new symbol.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ROUNDS = 4
MIN_COUNT = 16
_FILTER_BITS = 20
_MIX = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Grammar:
    """A compressed list of token sequences.

    Symbols below ``first_rule`` are token ids.  ``starts`` has the place in ``symbols``
    where each sequence begins, and the end; ``lengths`` has the number of tokens
    that each rule expands to, which finds a token's symbol without expanding the rest.
    """

    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray
    starts: np.ndarray
    symbols: np.ndarray

    @classmethod
    def compress(cls, tokens: np.ndarray, starts: np.ndarray, first_rule: int, rounds: int = ROUNDS,
                 min_count: int = MIN_COUNT) -> Grammar:
        """Replace pairs that stand at least ``min_count`` times, never across sequences.

        New symbols stay within 16 bits if the tokens do.  Each round takes the
        most frequent pairs, at most half of the symbols still free.
        """
        symbols, starts = tokens.astype(np.uint32), starts.astype(np.int64)
        # Two symbols side by side in one number; of short symbols it is half as long and sorted faster.
        number, bits = (np.uint32, 16) if first_rule < 1 << 16 else (np.uint64, 32)
        mix, half = number(_MIX >> 64 - 2 * bits), number(bits)
        free = (1 << bits) - first_rule
        rules = [np.zeros((0, 2), np.uint32)]
        made = 0
        for _ in range(rounds):
            pairs = symbols[:-1].astype(number) << half | symbols[1:]
            inside = np.ones(len(pairs), bool)
            inside[(cut := starts - 1)[(cut >= 0) & (cut < len(pairs))]] = False
            kinds, counts = np.unique(pairs[inside], return_counts=True)
            often = np.flatnonzero(counts >= min_count)
            if (room := (free - made + 1) // 2) < len(often):
                often = np.sort(often[np.argpartition(-counts[often], room)[:room]])
            if not len(often):
                break
            chosen = kinds[often]
            # A small table names the rule of nearly every place; only where pairs share a slot they are searched for.
            table = np.full(1 << _FILTER_BITS, -1, np.int32)
            slot = lambda keys: keys * mix >> number(2 * bits - _FILTER_BITS)
            table[slot(chosen)] = np.arange(len(chosen))
            rule = table[slot(pairs)]
            at = np.flatnonzero((rule >= 0) & inside)
            rule, own = rule[at], pairs[at]
            other = np.flatnonzero(chosen[rule] != own)
            rule[other] = np.searchsorted(chosen, own[other]).clip(max=len(chosen) - 1)
            hit = chosen[rule] == own
            at, rule = at[hit], rule[hit]
            # Of overlapping pairs, take every other one from the left.
            place = np.arange(len(at))
            run = np.maximum.accumulate(np.where(np.concatenate(([True], np.diff(at) != 1)), place, 0))
            take = (place - run) % 2 == 0
            at, rule = at[take], rule[take]
            symbols[at] = first_rule + made + rule
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            symbols, starts = symbols[stays], starts - np.searchsorted(at, starts - 1)
            rules.append(np.stack((chosen >> half, chosen & number(free + first_rule - 1)), axis=1).astype(np.uint32))
            made += len(chosen)
        rules = np.concatenate(rules)
        lengths = np.ones(len(rules), np.int64)
        size = lambda symbol: lengths[symbol - first_rule] if symbol >= first_rule else 1
        for k, (left, right) in enumerate(rules.tolist()):
            lengths[k] = size(left) + size(right)
        return cls(first_rule, rules, lengths, starts, symbols)

    def _sizes(self, symbols: np.ndarray) -> np.ndarray:
        new = symbols >= self.first_rule
        sizes = np.ones(len(symbols), np.int64)
        sizes[new] = self.lengths[symbols[new] - self.first_rule]
        return sizes

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The tokens of some symbols, replacing all rules of a level at once."""
        while (new := symbols >= self.first_rule).any():
            place = np.cumsum(1 + new) - 1 - new
            longer = np.empty(len(symbols) + int(new.sum()), np.uint32)
            pairs = self.rules[symbols[new] - self.first_rule]
            longer[place] = symbols
            longer[place[new]], longer[place[new] + 1] = pairs[:, 0], pairs[:, 1]
            symbols = longer
        return symbols

    def slice(self, sequence: int, start: int, stop: int) -> np.ndarray:
        """Tokens [start, stop) of one sequence, expanding only the symbols that cover them."""
        own = self.symbols[self.starts[sequence]:self.starts[sequence + 1]]
        ends = np.cumsum(self._sizes(own))
        first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
        before = ends[first - 1] if first else 0
        return self.expand(own[first:last])[start - before:stop - before]

    def counts(self) -> np.ndarray:
        """Number of tokens of each sequence."""
        total = np.concatenate(([0], np.cumsum(self._sizes(self.symbols))))
        return np.diff(total[self.starts])

    def to_bytes(self) -> bytes:
        """Five 64-bit counts, then the arrays; symbols take two bytes if they fit."""
        width = 2 if self.first_rule + len(self.rules) <= 1 << 16 else 4
        head = np.array([self.first_rule, len(self.rules), len(self.starts), len(self.symbols), width], "<i8")
        return b"".join((head.tobytes(), self.rules.astype("<u4").tobytes(), self.lengths.astype("<i8").tobytes(),
                         self.starts.astype("<i8").tobytes(), self.symbols.astype(f"<u{width}").tobytes()))

    @classmethod
    def from_bytes(cls, data: bytes) -> Grammar:
        first_rule, n_rules, n_starts, n_symbols, width = np.frombuffer(data, "<i8", 5).tolist()
        arrays, at = [], 40
        for kind, n in (("<u4", 2 * n_rules), ("<i8", n_rules), ("<i8", n_starts), (f"<u{width}", n_symbols)):
            arrays.append(np.frombuffer(data, kind, n, at))
            at += arrays[-1].nbytes
        rules, lengths, starts, symbols = arrays
        return cls(first_rule, rules.reshape(-1, 2), lengths, starts, symbols.astype(np.uint32))
