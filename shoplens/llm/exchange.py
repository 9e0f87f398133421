"""Asks about hashes of text parts across a whole collection.

Documents are dealt into blocks of a few megabytes. A block turns its texts into
distinct 64-bit keys with a value each, sorted, and sends them to buckets by
their leading bits. A bucket combines the values that all blocks sent for a key
and answers each block in the order it asked, so an answer needs no key. The
block reads its texts again, from the same shuffle, makes the same keys, and lays
the answers beside them.

A key that is everywhere comes once from each block, so no bucket grows hot.
Sorted keys are sent as differences with equal bytes side by side, which shuffle
compression shrinks to what they hold.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 4 << 20

#: From a block's documents and the answers so far, one array for each round, to
#: distinct sorted keys and their values.
Ask = Callable[[pa.Table, list[np.ndarray]], tuple[np.ndarray, np.ndarray]]
#: The same, to the rows that the block returns.
Finish = Callable[[pa.Table, list[np.ndarray]], pa.Table]
#: From all keys that reached a bucket, block after block, and their values to an
#: answer for each. Values may have several columns.
Resolve = Callable[[np.ndarray, np.ndarray], np.ndarray]

_ANSWERS = "block long, round int, bucket long, answers binary"


def pack(numbers: np.ndarray) -> bytes:
    return numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()


def distinct(keys: np.ndarray, values: np.ndarray | None = None,
             combine: np.ufunc = np.add) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted keys, each with its combined values or its count."""
    if values is None:
        return np.unique(keys, return_counts=True)
    if not len(keys):
        return keys, values
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], combine.reduceat(values[order], first)


def combined(combine: np.ufunc) -> Resolve:
    """Answers each key with the combined values of all equal keys."""

    def resolve(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        values[order] = np.repeat(combine.reduceat(values[order], first), np.diff(np.append(first, len(keys))))
        return values

    return resolve


class Exchange:
    """The documents (doc_id, text) of a collection in blocks, and the answers to
    the rounds of questions asked so far."""

    def __init__(self, docs: DataFrame):
        docs = docs.select("doc_id", "text")
        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        self.blocks = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 + size // BLOCK_BYTES)))
        self.bits = max(1, (size // BUCKET_BYTES).bit_length())
        self.answers: DataFrame | None = None
        self.rounds = 0

    def ask(self, ask: Ask, resolve: np.ufunc | Resolve, columns: tuple[int, ...] = ()) -> None:
        """Puts another round of questions, which may build on earlier answers.
        Keys have ``columns`` values each, one by default."""
        resolve = combined(resolve) if isinstance(resolve, np.ufunc) else resolve
        shift, number = np.uint64(64 - self.bits), self.rounds

        def send(texts: pa.Table, known: list[np.ndarray]) -> pa.Table:
            keys, values = ask(texts, known)
            bucket = (keys >> shift).astype(np.int64)
            cuts = np.flatnonzero(np.diff(bucket)) + 1
            parts = [p for p in zip(np.split(keys, cuts), np.split(values, cuts), strict=True) if len(p[0])]
            block = texts.column("block")[0].as_py()
            return pa.table({
                "block": pa.array([block] * len(parts), pa.int64()),
                "bucket": pa.array([int(k[0] >> shift) for k, _ in parts], pa.int64()),
                "keys": pa.array([pack(np.diff(k, prepend=np.uint64(0)).view(np.int64)) for k, _ in parts], pa.binary()),
                "values": pa.array([pack(v.ravel()) for _, v in parts], pa.binary())})

        def answer(asked: pa.Table) -> pa.Table:
            keys = [np.cumsum(unpack(k.as_py()).view(np.uint64), dtype=np.uint64) for k in asked.column("keys")]
            ends = np.cumsum([len(k) for k in keys])
            values = [unpack(v.as_py()).reshape(len(k), *columns) for k, v in zip(keys, asked.column("values"), strict=True)]
            values = resolve(np.concatenate(keys), np.concatenate(values))
            return pa.table({"block": asked.column("block"), "round": pa.array([number] * len(asked), pa.int32()),
                             "bucket": asked.column("bucket"),
                             "answers": pa.array([pack(v) for v in np.split(values, ends[:-1])], pa.binary())})

        sent = self._per_block(send, "block long, bucket long, keys binary, values binary")
        answers = sent.groupBy("bucket").applyInArrow(answer, _ANSWERS)
        self.answers = answers if self.answers is None else self.answers.unionByName(answers)
        self.rounds += 1

    def finish(self, finish: Finish, schema: str) -> DataFrame:
        """The rows that each block makes of its texts and all answers."""
        return self._per_block(finish, schema)

    def _per_block(self, work: Finish, schema: str) -> DataFrame:
        texts, rounds = self.blocks.groupBy("block"), self.rounds
        if self.answers is None:
            return texts.applyInArrow(lambda table: work(table, []), schema)

        def with_answers(table: pa.Table, answers: pa.Table) -> pa.Table:
            known = []
            for number in range(rounds):
                rows = answers.filter(pc.equal(answers.column("round"), number)).sort_by("bucket")
                known.append(np.concatenate([np.zeros(0, np.int64),
                                             *[unpack(a.as_py()) for a in rows.column("answers")]]))
            return work(table, known)

        return texts.cogroup(self.answers.groupBy("block")).applyInArrow(with_answers, schema)
