"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

A bit of a text's fingerprint is set if it is set in over half of the hashes of
its word shingles. Fingerprints that differ in at most ``MOST_BITS`` bits are
found by joining a binary trie of them with itself: node pairs are followed
down together, their differing bits add up, and a pair is dropped once it has
too many.

Tries are cut into parts that fit a task. The 64 bits form ``BLOCKS`` blocks;
two fingerprints with few differing bits agree in all but that many blocks, so
for each choice of blocks to agree, a trie starts with those blocks, and node
pairs that differ in them need not meet. Equal leading blocks name the part. A
part holds distinct fingerprints that differ in the 22 bits left at most, which
bounds it whatever the data are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.words import pieces
from shoplens.operators.components import link_components
from shoplens.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
MOST_BITS = 2
SEED = 42
BLOCKS = 6
#: Hashes whose bits are counted at once.
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, n: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text with A-Z lower-cased; 0 without words."""
    found = (text or b"").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    starts = np.zeros(len(found) + 1, np.int64)
    np.cumsum([len(w) + 1 for w in found], out=starts[1:])
    last = max(1, len(found) - n + 1)
    begin, end = starts[:last].tolist(), (starts[min(n, len(found)):] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for i in range(0, last, HASHES_AT_ONCE):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in
                           zip(begin[i:i + HASHES_AT_ONCE], end[i:i + HASHES_AT_ONCE], strict=True)], "<u8")
        ones += _ones(hashes)
    return int.from_bytes(np.packbits(2 * ones > last, bitorder="little").tobytes(), "little")


def _ones(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit set. Counts of eight bits are added
    at once, one to a byte of a 64-bit number, for up to 255 hashes a row."""
    rows = np.zeros((-(-len(hashes) // 255), 255), np.uint64)
    rows.flat[:len(hashes)] = hashes
    each = np.uint64(0x0101010101010101)
    sums = [((rows >> np.uint64(k)) & each).sum(1, dtype=np.uint64) for k in range(8)]
    by_byte = np.stack(sums).astype("<u8").view(np.uint8).reshape(8, len(rows), 8)
    return by_byte.sum(1, dtype=np.int64).T.ravel()


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of (doc_id, text); the 64 bits as a signed long."""

    def per_piece(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found = [fingerprint(t) for t in piece.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))],
                ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(per_piece, "doc_id long, fingerprint long")


def _orders(bits: int) -> list[list[int]]:
    """For each choice of blocks to agree, the 64 bits with those blocks first."""
    blocks = np.array_split(np.arange(64), BLOCKS)
    out = []
    for differ in combinations(range(BLOCKS), bits):
        agree = [b for i, b in enumerate(blocks) if i not in differ]
        out.append([int(x) for x in np.concatenate([*agree, *(blocks[i] for i in differ)])])
    return out


def _masks(bits: int) -> list[int]:
    """Of each trie the bits that must agree."""
    blocks = np.array_split(np.arange(64), BLOCKS)
    out = [sum(1 << int(63 - x) for i, b in enumerate(blocks) if i not in differ for x in b)
           for differ in combinations(range(BLOCKS), bits)]
    return [m - (1 << 64) if m >> 63 else m for m in out]


def trie_pairs(values: np.ndarray, order: list[int], agree: int, bits: int) -> np.ndarray:
    """Index pairs of values that share their first ``agree`` bits in ``order``
    and differ in at most ``bits`` of the others. ``values`` are distinct."""
    turned = np.zeros(len(values), np.uint64)
    for bit in order:
        turned = (turned << np.uint64(1)) | ((values >> np.uint64(63 - bit)) & np.uint64(1))
    at = np.argsort(turned)
    turned = turned[at]
    head = turned >> np.uint64(64 - agree)
    first = np.flatnonzero(np.concatenate([[True], head[1:] != head[:-1]]))
    last = np.append(first[1:], len(values))
    many = last - first > 1
    # A node is a range of the sorted values; a pair of nodes is a column here.
    nodes = np.stack([first[many], last[many], first[many], last[many], np.zeros(many.sum(), np.int64)])
    for depth in range(agree, 64):
        ones = np.concatenate([[0], np.cumsum((turned >> np.uint64(63 - depth)) & np.uint64(1))]).astype(np.int64)
        a, b, c, d, differ = nodes
        left, right = b - (ones[b] - ones[a]), d - (ones[d] - ones[c])
        same = a == c
        nodes = np.concatenate([
            np.stack([a, left, c, right, differ]), np.stack([left, b, right, d, differ]),
            np.stack([a, left, right, d, differ + 1]),
            np.stack([left, b, c, right, differ + 1])[:, ~same]], 1)
        a, b, c, d, differ = nodes
        nodes = nodes[:, (a < b) & (c < d) & (differ <= bits) & ((a != c) | (b - a > 1))]
    return at[nodes[[0, 2]]]


def close_fingerprints(values: DataFrame, bits: int = MOST_BITS) -> DataFrame:
    """Links (src, dst) between distinct ``fingerprint`` values that differ in
    at most ``bits`` bits; every such pair at least once."""
    orders, agree = _orders(bits), 64 - sum(len(b) for b in np.array_split(np.arange(64), BLOCKS)[:bits])

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        if not table.num_rows:
            return
        tries, found = (table.column(c).to_numpy() for c in ("trie", "fingerprint"))
        for trie in np.unique(tries).tolist():
            own = found[tries == trie].view(np.uint64)
            src, dst = own[trie_pairs(own, orders[trie], agree, bits)].view(np.int64)
            for i in range(0, len(src), 1 << 20):
                yield pa.RecordBatch.from_arrays([pa.array(src[i:i + (1 << 20)]), pa.array(dst[i:i + (1 << 20)])],
                                                 ["src", "dst"])

    masks = F.array(*[F.lit(m).cast("long") for m in _masks(bits)])
    parts = values.select("fingerprint", F.posexplode(masks).alias("trie", "mask")) \
        .withColumn("part", F.xxhash64("trie", F.col("fingerprint").bitwiseAND(F.col("mask")))) \
        .select("trie", "fingerprint", "part")
    return parts.repartition("part").select("trie", "fingerprint").mapInArrow(join, "src long, dst long")


def near_duplicates(docs: DataFrame, bits: int = MOST_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id): documents linked by fingerprints
    that differ in at most ``bits`` bits share the smallest id among them.

    Links are searched between distinct fingerprints, so any number of copies
    costs one. Repeated ids give a row each; null texts count as empty ones; a
    document without id keeps its row and the component of its fingerprint.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs).checkpoint(eager=True)
    values = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint(eager=True)
    groups = link_components(close_fingerprints(values, bits)).select(
        F.col("id").alias("fingerprint"), F.col("component").alias("group"))
    grouped = values.join(groups, "fingerprint", "left") \
        .withColumn("group", F.coalesce("group", "fingerprint"))
    smallest = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "group").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
