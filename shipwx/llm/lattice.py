"""All ways to build words from a fixed set of pieces, searched for many words at once.

Texts repeat their words, so callers keep results by word (``WordCache``) and
hand only new ones to a ``Lattice``. That steps through the positions of all
words together, with one array operation per position and piece length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Letters after which sums over long words are scaled.
_SCALED_LETTERS = 32


class WordCache(dict):
    """Results by word; ``solve`` gets the new words of a group and returns theirs.

    At ``limit`` words the cache starts anew, but words that it held are taken
    over when they are used again, so only rare ones are solved twice. That
    bounds memory and changes no result.
    """

    def __init__(self, solve: Callable[[list[str]], Iterable], limit: int = 250_000):
        super().__init__()
        self.solve, self.limit, self.before = solve, limit, {}

    def learn(self, words: Iterable[str]) -> None:
        words = set(words)
        # Set operations with a dict would go through all of its words.
        new = [w for w in words if w not in self]
        if len(self) + len(new) > self.limit:
            self.before = dict(self)
            self.clear()
            new = list(words)
        self.update((w, self.before[w]) for w in new if w in self.before)
        new = [w for w in new if w not in self.before]
        self.update(zip(new, self.solve(new)))

    def results(self, words: list) -> list:
        """The result of each word, none of which may be None; new words are learned."""
        found = list(map(self.get, words))
        self.learn(w for w, x in zip(words, found) if x is None)
        return [self[w] if x is None else x for w, x in zip(words, found)]


def text_groups(batch: pa.RecordBatch, column: str = "text", most_chars: int = 1_000_000) -> Iterator[tuple[int, list[str]]]:
    """First row and texts (null as empty) of consecutive rows, of about ``most_chars`` together."""
    values = batch.column(column)
    first, group, size = 0, [], 0
    for i in range(len(values)):
        group.append(values[i].as_py() or "")
        size += len(group[-1])
        if size >= most_chars:
            yield first, group
            first, group, size = i + 1, [], 0
    if group:
        yield first, group


class Words:
    """Words as one array of code points, longest first, with one node before each and after every character.

    ``order`` has each word's place in the list given.
    """

    def __init__(self, words: list[str]):
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        self.order = np.argsort(-lengths, kind="stable")
        self.lengths = lengths[self.order]
        joined = "".join([words[i] for i in self.order.tolist()])
        self.codes = np.frombuffer(joined.encode("utf-32-le"), dtype="<u4").astype(np.uint64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.nodes = self.starts + np.arange(len(words))
        self.total = len(self.codes) + len(words)
        self.word_of = np.repeat(np.arange(len(words)), self.lengths)

    def reaching(self, length: int) -> int:
        """How many words have at least this length."""
        return int(np.searchsorted(-self.lengths, -length, side="right"))


class Lattice:
    """Pieces and their beginnings by length, found in texts by a rolling 64-bit hash.

    A piece's number is its place in ``pieces``; ``len(pieces)`` stands for none.
    """

    def __init__(self, pieces: list[str]):
        self.none = len(pieces)
        self.longest = max(map(len, pieces), default=1)
        by_prefix: list[dict[int, int]] = [{} for _ in range(self.longest)]
        for i, piece in enumerate(pieces):
            h = 0
            for n, c in enumerate(map(ord, piece)):
                h = ((h + c + 1) * int(_MIX)) & 0xFFFFFFFFFFFFFFFF
                by_prefix[n].setdefault(h, self.none)
            by_prefix[n][h] = i
        self.tables = []
        for prefixes in by_prefix:
            keys = np.array(sorted(prefixes), dtype=np.uint64)
            self.tables.append((keys, np.array([prefixes[int(k)] for k in keys], dtype=np.int32)))

    def find(self, words: Words) -> list[np.ndarray]:
        """For each piece length from 1, the piece that begins at each character, or none.

        A place is followed only while what was read begins some piece.
        """
        codes, found = words.codes, []
        ends = (words.starts + words.lengths)[words.word_of]
        at = np.arange(len(codes))
        hashed = np.zeros(len(codes), dtype=np.uint64)
        for n, (keys, numbers) in enumerate(self.tables, 1):
            match = np.full(len(codes), self.none, dtype=np.int32)
            found.append(match)
            inside = at + n <= ends[at]
            at, hashed = at[inside], hashed[inside]
            hashed = (hashed + codes[at + n - 1] + np.uint64(1)) * _MIX
            place = np.minimum(np.searchsorted(keys, hashed), len(keys) - 1)
            known = keys[place] == hashed
            at, hashed = at[known], hashed[known]
            match[at] = numbers[place[known]]
        return found

    def shortest(self, words: Words, costs: np.ndarray, unknown: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The cheapest path through each word (tropical semiring).

        Returns the pieces of all paths in turn, the code point each begins
        with, and where each word's path begins, with the end after the last.
        A character taken by itself without a piece costs ``unknown``.
        """
        found = self.find(words)
        costs = np.append(costs, np.inf)
        best = np.full(words.total, np.inf)
        back = np.ones(words.total, dtype=np.int64)
        best[words.nodes] = 0.0
        for end in range(1, int(words.lengths.max(initial=0)) + 1):
            k = words.reaching(end)
            starts, nodes = words.starts[:k] + end, words.nodes[:k] + end
            least, step = best[nodes - 1] + np.minimum(costs[found[0][starts - 1]], unknown), np.ones(k, dtype=np.int64)
            for n in range(2, min(end, len(found)) + 1):
                cost = best[nodes - n] + costs[found[n - 1][starts - n]]
                better = cost < least
                least[better], step[better] = cost[better], n
            best[nodes], back[nodes] = least, step
        steps, at, live = [], words.lengths.copy(), np.arange(len(words.lengths))
        live = live[at > 0]
        while len(live):
            n = back[words.nodes[live] + at[live]]
            at[live] -= n
            steps.append((live, words.starts[live] + at[live], n))
            live = live[at[live] > 0]
        if not steps:
            return np.zeros(0, np.int32), np.zeros(0, np.uint64), np.zeros(len(words.lengths) + 1, np.int64)
        word, char, n = (np.concatenate([s[i] for s in steps]) for i in range(3))
        by_place = np.argsort(char)
        word, char, n = word[by_place], char[by_place], n[by_place]
        pieces = np.stack(found)[n - 1, char]
        return pieces, words.codes[char], np.searchsorted(word, np.arange(len(words.lengths) + 1))

    def forward(
        self, words: Words, chances: np.ndarray, unknown: float, found: list[np.ndarray] | None = None,
        logs: np.ndarray | None = None,
    ) -> np.ndarray:
        """Sum over all ways to reach each node; ``chances`` has a row per piece and a column per model.

        The sums of long words become too small for a number. With ``logs``, a
        row per word and a column per model, they are scaled up on the way, and
        what they were scaled down by, as a logarithm, is added there.
        """
        found = found or self.find(words)
        chances = np.vstack([chances, np.zeros(chances.shape[1])])
        mass = np.zeros((words.total, chances.shape[1]))
        mass[words.nodes] = 1.0
        for end in range(1, int(words.lengths.max(initial=0)) + 1):
            k = words.reaching(end)
            starts, nodes = words.starts[:k] + end, words.nodes[:k] + end
            total = mass[nodes - 1] * np.maximum(chances[found[0][starts - 1]], unknown)
            for n in range(2, min(end, len(found)) + 1):
                piece = found[n - 1][starts - n]
                hit = np.nonzero(piece != self.none)[0]
                total[hit] += mass[nodes[hit] - n] * chances[piece[hit]]
            mass[nodes] = total
            if logs is not None and end % _SCALED_LETTERS == 0:
                logs[:k] += np.log(total)
                for n in range(min(end, len(found)) + 1):
                    mass[nodes - n] /= total
        return mass

    def expected_counts(self, words: Words, chances: np.ndarray, unknown: float, times: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all ways weighted by their probability (one model).

        ``times`` says how often each word occurs, in the words' own order.
        """
        found = self.find(words)
        ahead = self.forward(words, chances[:, None], unknown, found)[:, 0]
        padded = np.append(chances, 0.0)
        behind = np.zeros(words.total)
        ends = words.nodes + words.lengths
        behind[ends] = 1.0
        for left in range(1, int(words.lengths.max(initial=0)) + 1):
            k = words.reaching(left)
            starts, nodes = words.starts[:k] + words.lengths[:k] - left, ends[:k] - left
            total = behind[nodes + 1] * np.maximum(padded[found[0][starts]], unknown)
            for n in range(2, min(left, len(found)) + 1):
                total += behind[nodes + n] * padded[found[n - 1][starts]]
            behind[nodes] = total
        counts = np.zeros(self.none + 1)
        node = np.arange(len(words.codes)) + words.word_of
        scale = (times[words.order] / ahead[ends])[words.word_of]
        for n, piece in enumerate(found, 1):
            inside = np.nonzero((piece != self.none) & (node + n <= ends[words.word_of]))[0]
            use = ahead[node[inside]] * padded[piece[inside]] * behind[node[inside] + n] * scale[inside]
            counts += np.bincount(piece[inside], weights=use, minlength=self.none + 1)
        return counts[:-1]
