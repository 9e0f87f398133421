"""Documents that hold benchmark items, also with their parts in another order.

Greedy string tiling: five-word seeds that a document and an item share, found
by a running hash, grow into matches along equal distance. The longest match is
marked, then the longest one left among unmarked words, and so on. The share of
the item's words that end up marked decides. Items too short for a seed would turn up
in any prose; they count where they stand alone, as whole lines of a document.

The benchmark is a query set held against all documents. It is sent out in
blocks of bounded size, each scanned for by one pass over the documents.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.words import Words, pieces, runs, words

SEED_WORDS = 5
#: Share of an item's words that makes a document contaminated.
MIN_COVERAGE = 0.8
#: Benchmark text sent out at once, in bytes, unless a single item is longer.
BLOCK_BYTES = 4 << 20

LEAKS = "array<struct<item_id: bigint, coverage: double, tiles: int>>"


def item_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's (item_id, text) in blocks, spread by a hash of the text.
    Items without text are left out."""
    items = benchmark.select("item_id", "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-size // block_bytes)
    for k in range(n):
        rows = items.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(n)) == k).collect()
        if rows:
            yield [(r.item_id, r.text) for r in rows]


class Items:
    """A block of benchmark items, searchable by the hashes of its seeds."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [i for i, _ in items]
        found = words(pa.array([t for _, t in items], pa.string()), lower=True)
        self.bounds, self.sizes = found.bounds, np.diff(found.bounds)
        seeds = runs(found.hashes(), SEED_WORDS)
        at = np.flatnonzero(found.left()[:len(seeds)] >= SEED_WORDS)
        self.at = at[np.argsort(seeds[at], kind="stable")]
        self.seeds = seeds[self.at]
        self.mask = np.uint64((1 << max(10, (32 * len(at)).bit_length())) - 1)
        self.maybe = np.zeros(int(self.mask) + 1, bool)
        self.maybe[self.seeds & self.mask] = True
        self.short: dict[int, dict[int, list]] = {}
        for k in np.flatnonzero((self.sizes > 0) & (self.sizes < SEED_WORDS)):
            n, first = int(self.sizes[k]), self.bounds[k]
            name = int(runs(found.hashes()[first:first + n], n)[0])
            self.short.setdefault(n, {}).setdefault(name, []).append(self.ids[k])

    def leaks(self, texts: pa.Array, min_coverage: float) -> list[list[tuple[int, float, int]]]:
        """For each text its (item_id, coverage, number of tiles), largest coverage first."""
        out: list[list] = [[] for _ in range(len(texts))]
        found = words(texts, lower=True)
        seeds = runs(found.hashes(), SEED_WORDS)
        at = np.flatnonzero(self.maybe[seeds & self.mask])
        at = at[found.left()[at] >= SEED_WORDS]
        lo, hi = (np.searchsorted(self.seeds, seeds[at], side) for side in ("left", "right"))
        many = hi - lo
        theirs = np.repeat(at, many)
        ours = self.at[np.repeat(lo - np.cumsum(many) + many, many) + np.arange(many.sum())]
        text = np.searchsorted(found.bounds, theirs, "right") - 1
        item = np.searchsorted(self.bounds, ours, "right") - 1
        order = np.lexsort((theirs, theirs - ours, item, text))
        text, item, theirs, ours = text[order], item[order], theirs[order], ours[order]
        cuts = np.flatnonzero((np.diff(text) != 0) | (np.diff(item) != 0)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(text)], strict=True):
            if a == b:
                continue
            size = int(self.sizes[item[a]])
            if SEED_WORDS * len(np.unique(ours[a:b])) < min_coverage * size:
                continue  # not even without overlaps
            marked, tiles = tile(theirs[a:b], ours[a:b])
            if marked >= min_coverage * size:
                out[text[a]].append((self.ids[item[a]], marked / size, tiles))
        for n, names in self.short.items():
            for t, i in sorted(set(self._whole_lines(found, n, names)), key=str):
                out[t].append((i, 1.0, 1))
        return [sorted(x, key=lambda leak: (-leak[1], str(leak[0]))) for x in out]


    @staticmethod
    def _whole_lines(found: Words, n: int, names: dict[int, list]) -> Iterator[tuple[int, int]]:
        """(text, item_id) of the items of ``n`` words that fill whole lines."""
        named = runs(found.hashes(), n)
        at = np.flatnonzero(np.isin(named, np.array(list(names), np.uint64)) & (found.left()[:len(named)] >= n))
        breaks = np.append(0, np.cumsum(found.data == 10))
        texts = np.searchsorted(found.bounds, at, "right") - 1
        for k, t in zip(at, texts):
            before = found.ends[k - 1] if k > found.bounds[t] else None
            after = found.starts[k + n] if k + n < found.bounds[t + 1] else None
            if (before is None or breaks[found.starts[k]] > breaks[before]) and \
                    (after is None or breaks[after] > breaks[found.ends[k + n - 1]]):
                yield from ((int(t), i) for i in names[int(named[k])])


def tile(theirs: np.ndarray, ours: np.ndarray) -> tuple[int, int]:
    """Words marked by greedy tiling, and the number of tiles. The positions of
    equal seeds come ordered by their distance, then by position."""
    cuts = np.flatnonzero((np.diff(theirs - ours) != 0) | (np.diff(theirs) != 1)) + 1
    first, last = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(ours)]])
    matches = [(-(b - a + SEED_WORDS - 1), int(ours[a]), int(theirs[a]))
               for a, b in zip(first.tolist(), last.tolist(), strict=True)]
    heapq.heapify(matches)
    used_ours, used_theirs, tiles = set(), set(), 0
    while matches:
        size, i, j = heapq.heappop(matches)
        free = [k for k in range(-size) if i + k not in used_ours and j + k not in used_theirs]
        if len(free) == -size:
            used_ours.update(range(i, i - size))
            used_theirs.update(range(j, j - size))
            tiles += 1
            continue
        start = 0
        for k in range(1, len(free) + 1):
            if k == len(free) or free[k] != free[k - 1] + 1:
                if k - start >= SEED_WORDS:
                    heapq.heappush(matches, (start - k, i + free[start], j + free[start]))
                start = k
    return len(used_ours), tiles


def leaked_items(text: str | Column, items: list[tuple[int, str]],
                 min_coverage: float = MIN_COVERAGE) -> Column:
    """The items of a block that a text column holds, each with its coverage."""

    @F.pandas_udf(LEAKS)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        block = Items(items)
        for texts in batches:
            batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
            yield pd.Series([[{"item_id": i, "coverage": c, "tiles": n} for i, c, n in leaks]
                             for piece in pieces(iter([batch]))
                             for leaks in block.leaks(piece.column("text"), min_coverage)], dtype=object)

    return search(text)


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, coverage, tiles) of every document and every item of
    which it holds ``MIN_COVERAGE`` of the words. Items of fewer than five words must
    fill whole lines; null texts hold nothing."""
    found = docs.sparkSession.createDataFrame([], f"doc_id bigint, leaks {LEAKS}")
    for block in item_blocks(benchmark):
        found = found.unionByName(docs.select("doc_id", leaked_items("text", block).alias("leaks")))
    return found.select("doc_id", F.inline("leaks"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, all columns unchanged."""
    for block in item_blocks(benchmark):
        docs = docs.where(F.size(leaked_items("text", block)) == 0)
    return docs


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return contaminated(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                        spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
