"""Benchmark leaks in documents, found by greedy string tiling.

Documents and benchmark items are compared as sequences of words. Runs of words that both have
(seeds) select the candidate pairs. For a pair, the longest common passages are marked one after
another, none overlapping, found by running Karp-Rabin hashes; a passage whose parts were put in
another order is therefore covered just as well. A document leaks an item if its tiles cover a
large enough share of the item.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

#: Fewest words of a tile.
MIN_TILE = 5
#: Share of an item's words that tiles must cover.
MIN_COVERAGE = 0.5
#: Benchmark text that one pass over the documents takes along, in characters.
BLOCK_CHARS = 8_000_000
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Lowers A-Z and turns ASCII punctuation and control characters into spaces.
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def folded_words(text: str | None) -> list[bytes]:
    """Words of a text without case and punctuation of the ASCII range."""
    return (text or "").encode().translate(FOLD).split()


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Running hash of every window of ``size`` word numbers.

    Built from prefix hashes, modulo 2^64: the hash of a window is its prefix's hash less the
    shifted hash of what lies before it.
    """
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out, width, power = np.zeros(n, np.uint64), 1, BASE
    part, done = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93), 0
    with np.errstate(over="ignore"):
        while True:  # doubles the window width; joins the widths that make up size
            if size & width:
                out = out * power + part[done:done + n]
                done += width
            if done == size:
                return out
            part = part[:-width] * power + part[width:]
            width, power = 2 * width, power * power


def tile_pair(a: np.ndarray, b: np.ndarray, min_tile: int = MIN_TILE) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two word sequences: ``(start in a, start in b, length)``.

    Longest matches come first; ties go to the earliest place in ``b``, then in ``a``.
    """
    free_a, free_b = np.ones(len(a), bool), np.ones(len(b), bool)
    tiles: list[tuple[int, int, int]] = []

    def matches(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unmarked windows of b, their hashes, and whether a has each unmarked."""
        sides = []
        for words, free in ((a, free_a), (b, free_b)):
            marked = np.concatenate([[0], np.cumsum(~free)])
            at = np.flatnonzero(marked[size:] == marked[:-size]) if len(words) >= size else np.empty(0, int)
            sides.append((at, window_hashes(words, size)[at]))
        (at_a, hash_a), (at_b, hash_b) = sides
        return at_b[np.isin(hash_b, hash_a)], at_a, hash_a

    most = min(len(a), len(b))
    while most >= min_tile:
        low, high = min_tile - 1, most  # the longest match, by halving: parts of a match match too
        while low < high:
            size = (low + high + 1) // 2
            if len(matches(size)[0]):
                low = size
            else:
                high = size - 1
        if low < min_tile:
            break
        at_b, at_a, hash_a = matches(low)
        hash_b = window_hashes(b, low)
        for at in at_b.tolist():
            if not free_b[at:at + low].all():
                continue
            for start in at_a[hash_a == hash_b[at]].tolist():
                if free_a[start:start + low].all() and np.array_equal(a[start:start + low], b[at:at + low]):
                    free_a[start:start + low] = free_b[at:at + low] = False
                    tiles.append((start, at, low))
                    break
        most = low - 1 if low > min_tile else 0
    return tiles


class Benchmark:
    """A block of benchmark items, ready to be searched for in documents."""

    def __init__(self, items: list[tuple[object, str]], min_tile: int = MIN_TILE, min_coverage: float = MIN_COVERAGE):
        self.min_tile, self.min_coverage = min_tile, min_coverage
        self.numbers: dict[bytes, int] = {}
        self.ids, self.words = [], []
        for item, text in items:
            words = folded_words(text)
            if words:
                self.ids.append(item)
                self.words.append(np.array([self.numbers.setdefault(w, len(self.numbers)) for w in words], np.int64))
        hashes = [window_hashes(w, min_tile) for w in self.words]
        owner = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
        place = np.concatenate([np.arange(len(h)) for h in hashes]) if hashes else np.empty(0, int)
        seeds = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.owner, self.place = seeds[order], owner[order], place[order]

    def leaks(self, text: str | None) -> list[tuple[object, float, int]]:
        """Items that the text covers: ``(item, coverage, number of tiles)``."""
        words = folded_words(text)
        if len(words) < self.min_tile or not len(self.seeds):
            return []
        found = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.concatenate([[0], np.cumsum(found < 0)])
        known = np.flatnonzero(unknown[self.min_tile:] == unknown[:-self.min_tile])
        if not len(known):
            return []
        hashes = np.unique(window_hashes(found, self.min_tile)[known])
        first, last = np.searchsorted(self.seeds, hashes), np.searchsorted(self.seeds, hashes, "right")
        counts = last - first
        if not counts.any():
            return []
        hits = np.repeat(first - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
        out = []
        for item in np.unique(self.owner[hits]).tolist():
            target = self.words[item]
            reach = np.zeros(len(target), bool)  # words that any tile could cover
            starts = self.place[hits[self.owner[hits] == item]]
            reach[(starts[:, None] + np.arange(self.min_tile)).ravel()] = True
            if reach.mean() < self.min_coverage:
                continue
            tiles = tile_pair(found, target, self.min_tile)
            covered = sum(length for _, _, length in tiles) / len(target)
            if covered >= self.min_coverage:
                out.append((self.ids[item], covered, len(tiles)))
        return out


def _blocks(items: DataFrame, chars: int) -> Iterator[list[Row]]:
    """The rows of ``items`` in lists of bounded text size."""
    block, size = [], 0
    for row in items.toLocalIterator():
        if block and size + len(row[1]) > chars:
            yield block
            block, size = [], 0
        block.append(row)
        size += len(row[1])
    yield block


class SharedBlock:
    """A broadcast block of items; each Python worker prepares it once."""

    _ready: dict[str, Benchmark] = {}

    def __init__(self, spark, rows: list[Row], min_tile: int, min_coverage: float):
        self.rows = spark.sparkContext.broadcast([tuple(row) for row in rows])
        self.key, self.settings = uuid4().hex, (min_tile, min_coverage)

    def get(self) -> Benchmark:
        if self.key not in self._ready:
            self._ready.clear()
            self._ready[self.key] = Benchmark(self.rows.value, *self.settings)
        return self._ready[self.key]


def shared_blocks(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text", min_tile: int = MIN_TILE,
                  min_coverage: float = MIN_COVERAGE, block_chars: int = BLOCK_CHARS) -> list[SharedBlock]:
    """The benchmark in blocks small enough to broadcast, each for a pass of its own over the documents."""
    chosen = benchmark.select(F.col(item_col), F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    return [SharedBlock(benchmark.sparkSession, rows, min_tile, min_coverage) for rows in _blocks(chosen, block_chars)]


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", **settings) -> DataFrame:
    """Leaked items by document: ``(id_col, item_id, coverage, n_tiles)``.

    ``coverage`` is the share of the item's words that lie in common passages of at least
    ``min_tile`` words. Only pairs that reach ``min_coverage`` are returned. Null and short texts
    on either side (fewer words than a tile) leak nothing; repeated rows give repeated results.
    """
    chosen = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    ids, items = chosen.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
    schema = f"`{id_col}` {ids}, item_id {items}, coverage double, n_tiles int"

    def search(block: SharedBlock) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = block.get()
            for batch in batches:
                rows = [(k, *leak) for k, text in enumerate(batch.column(1)) for leak in known.leaks(text.as_py())]
                if rows:
                    at, item, coverage, tiles = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(at)), pa.array(item), pa.array(coverage, pa.float64()),
                         pa.array(tiles, pa.int32())], [id_col, "item_id", "coverage", "n_tiles"])
        return chosen.mapInArrow(run, schema)

    found = [search(block) for block in shared_blocks(benchmark, item_col, **settings)]
    total = found[0]
    for more in found[1:]:
        total = total.unionByName(more)
    return total


def drop_leaking(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **settings) -> DataFrame:
    """The rows of ``docs`` that leak no benchmark item, columns unchanged."""
    at = docs.columns.index(text_col)

    def keep(rows: DataFrame, block: SharedBlock) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = block.get()
            for batch in batches:
                yield batch.filter(pa.array([not known.leaks(text.as_py()) for text in batch.column(at)], pa.bool_()))
        return rows.mapInArrow(run, docs.schema)

    for block in shared_blocks(benchmark, **settings):
        docs = keep(docs, block)
    return docs
