"""Packing tokenised documents into fixed-size training sequences.

Only the number of pieces of each length decides how sequences are filled, and there are
no more lengths than a sequence has tokens. So the plan is made from that small table,
for any number of documents: pieces above a third of the capacity are matched largest
with largest that fits, at most two to a sequence, then smaller pieces go where the
fullest sequence still has room. Spark numbers the pieces of each length and looks each
one's place up in the plan; token ids never move between machines.
"""

from __future__ import annotations

import functools
import json
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm import words
from ledgerlake.llm.frames import pick, sized, stored

# How the byte-level vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A run of white space this long is left to the slower tokenizer, which has no stack to run out of.
_LONG_BLANK = 50_000


@functools.cache
def _encoder(path: str):
    """A function from text to token ids for a byte-level BPE file of the tokenizers library."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("file", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    slow = tokenizers.Tokenizer.from_file(path)
    blank = re.compile(rf"\s{{{_LONG_BLANK}}}")

    def encode(text: str) -> np.ndarray:
        if len(text) > _LONG_BLANK and blank.search(text):
            return np.array(slow.encode(text, add_special_tokens=False).ids, np.int32)
        return fast.encode_to_numpy(text, allowed_special="all").astype(np.int32)

    return encode


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """``start, length`` of the pieces of a document: all full but perhaps the first."""
    first = (length - 1) % capacity + 1
    return [(0, first), *((start, capacity) for start in range(first, length, capacity))]


def _tokenised(path: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = _encoder(path), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for first, stop in words.slices(batch.column(1)):
                rows, ids = [], []
                for i in range(first, stop):
                    tokens = np.append(encode(batch.column(1)[i].as_py() or ""), np.int32(end_id))
                    ids.append(tokens)
                    for piece, (start, length) in enumerate(cut(len(tokens), capacity)):
                        rows.append((i, piece, start, length, seen[length]))
                        seen[length] += 1
                owner, piece, start, length, nth = np.array(rows, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(owner)),
                        pa.array(piece, pa.int32()),
                        pa.array(start),
                        pa.array(length),
                        pa.ListArray.from_arrays(
                            pa.array(np.concatenate(([0], np.cumsum(length))), pa.int32()), pa.array(np.concatenate(ids))
                        ),
                        pa.array(np.full(len(rows), task), pa.int32()),
                        pa.array(nth),
                    ],
                    names=["id", "piece", "start", "length", "tokens", "task", "nth"],
                )

    return run


def plan_sequences(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Fill sequences from ``counts[length]`` pieces of each length.

    Returns rows of ``length, from, per_sequence, sequence, offset``: pieces of ``length``
    numbered ``from`` and up (to the next row of that length) go ``per_sequence`` to each
    sequence from ``sequence`` on, side by side from ``offset``.
    """
    left, placed = counts.copy(), np.zeros(capacity + 1, np.int64)
    plan: list[tuple[int, int, int, int, int]] = []
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: (first sequence, sequences)
    total = 0

    def place(length: int, each: int, first: int, sequences: int, offset: int) -> None:
        plan.append((length, int(placed[length]), each, first, offset))
        placed[length] += each * sequences
        left[length] -= each * sequences

    for length in range(capacity, capacity // 3, -1):
        while left[length]:
            partner = min(length, capacity - length)
            while 3 * partner > capacity and left[partner] <= (partner == length):
                partner -= 1
            if 3 * partner <= capacity:
                partner, n = 0, int(left[length])
            else:
                n = int(left[length] // 2 if partner == length else min(left[length], left[partner]))
            place(length, 1, total, n, 0)
            if partner:
                place(partner, 1, total, n, length)
            room[capacity - length - partner].append((total, n))
            total += n
    for length in range(capacity // 3, 0, -1):
        for free in range(length, capacity + 1):
            groups = room.pop(free, []) if left[length] else []
            while groups:
                first, n = groups.pop()
                each = min(free // length, int(left[length]))
                if not each:
                    room[free].append((first, n))
                    continue
                used = min(n, int(left[length]) // each)
                place(length, each, first, used, capacity - free)
                room[free - each * length].append((first, used))
                if used < n:
                    groups.append((first + used, n - used))
        while left[length]:
            each = min(capacity // length, int(left[length]))
            n = int(left[length]) // each
            place(length, each, total, n, 0)
            room[capacity - each * length].append((total, n))
            total += n
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def pack_documents(
    spark: SparkSession,
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 1024,
    end_id: int = 2,
) -> DataFrame:
    """Tokenise whole documents, end each with ``end_id`` and pack them into sequences.

    ``tokenizer_path`` names a byte-level BPE file of the tokenizers library that every
    executor can open. Only documents longer than ``capacity`` tokens are cut; their first
    piece may be shorter than the others. Returns one row per piece: the id, ``piece``
    (from 0), ``start`` (tokens of its document before it), ``length``, ``tokens``,
    ``sequence_id`` and ``offset`` (tokens before it in its sequence). A null or empty
    text is the end token alone. Repeated rows are packed as often as they occur.
    """
    texts = pick(docs, id=id_col, text=text_col)
    schema = (
        f"id {texts.schema['id'].dataType.simpleString()}, piece int, start long, length long, "
        "tokens array<int>, task int, nth long"
    )
    pieces = stored(spark, texts.mapInArrow(_tokenised(tokenizer_path, capacity, end_id), schema), "pieces")
    # A piece's number among those of its length: its number in its task, after earlier tasks'.
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = stored(
        spark,
        pieces.groupBy("length", "task")
        .agg(F.count("nth").alias("n"))
        .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))),
        "lengths",
    )
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in by_task.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    plan = spark.sparkContext.broadcast(plan_sequences(counts, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        rows = plan.value
        at = np.searchsorted((rows[:, 0] << 44) + rows[:, 1], (length.to_numpy() << 44) + nth.to_numpy(), side="right") - 1
        _, start, each, sequence, offset = rows[at].T
        beyond = nth.to_numpy() - start
        return pd.DataFrame({"sequence_id": sequence + beyond // each, "offset": offset + beyond % each * length.to_numpy()})

    return (
        pieces.join(sized(by_task.select("length", "task", "before")), ["length", "task"])
        .withColumn("place", place("length", F.col("before") + F.col("nth")))
        .select(F.col("id").alias(id_col), "piece", "start", "length", "tokens", "place.sequence_id", "place.offset")
    )


@F.pandas_udf(T.LongType())
def tokens_crc32(tokens: pd.Series) -> pd.Series:
    """CRC-32 of token ids as little-endian unsigned 32-bit numbers."""
    return tokens.map(lambda ids: zlib.crc32(np.asarray(ids, "<u4").tobytes()))
