"""Removing passages that stand earlier in the corpus, word for word.

A passage counts as repeated from a set number of words (a window) on. Every window has an
anchor, its run of a few words with the smallest hash, so equal windows have equal anchors
wherever they stand. Consecutive windows with one anchor form a segment.

1. Segments are grouped by anchor. Where an anchor only occurs in one segment text, the first
   document that has it keeps it, and all later ones lose it.
2. Where segments around an anchor differ, their first occurrences go to shards by anchor. A
   shard builds a compressed full-text index of its segments (``fm_index``) and searches it
   backwards for their windows: the first place where a window occurs keeps it.
3. Anchors with very many different segments, like the end of a passage that half the corpus
   repeats, would overload a shard. Their windows are grouped by hash instead.

Only hashes travel until the last step, in which every document gets the list of what it
keeps and loses the words of all other windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import words
from ledgerlake.llm.fm_index import FmIndex
from ledgerlake.llm.frames import pick, sized, stored

SHARD_WORDS = 1 << 18
# Different segments around one anchor that a shard takes in.
MOST_SEGMENTS = 1000
# Largest list of anchors that is copied to every executor; an anchor is one number.
MOST_ANCHORS = 1_000_000
EVERY_WINDOW = -1  # a mask with all bits set

_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


@dataclass
class Segments:
    """Runs of windows with one anchor, in the words of several texts."""

    text: np.ndarray  # number of the text
    start: np.ndarray  # first word, counted over all texts
    size: np.ndarray  # windows
    anchor: np.ndarray
    content: np.ndarray  # hash of all words of the windows
    first: np.ndarray  # whether the text has this content for the first time


def _anchor_words(window: int) -> int:
    """Enough words to be rare, and few enough windows to a segment for the bits of a mask."""
    return max(1, 2 * window // 5, window - 62)


def segments(found: words.Words, window: int) -> Segments:
    hashes, size = found.hashes, _anchor_words(window)
    places = np.arange(max(0, len(hashes) - window + 1))
    text = np.searchsorted(found.first, places, side="right") - 1
    inside = places + window <= found.first[text + 1]
    if not inside.any():
        none = np.empty(0, np.int64)
        return Segments(none, none, none, none, none, none.astype(bool))
    grams = words.run_hashes(hashes, np.arange(len(hashes) - size + 1), size)
    anchor = places + sliding_window_view(grams, window - size + 1).argmin(axis=1)
    places, text, anchor = places[inside], text[inside], anchor[inside]
    opens = np.concatenate(([True], (np.diff(anchor) != 0) | (np.diff(text) != 0)))
    starts, n = places[opens], np.diff(np.append(np.flatnonzero(opens), len(places)))
    content = words.run_hashes(hashes, starts, n + window - 1)
    first = np.zeros(len(starts), bool)
    first[np.unique(_of_text(text[opens], content), return_index=True)[1]] = True
    return Segments(text[opens], starts, n, grams[anchor[opens]].view(np.int64), content.view(np.int64), first)


def _of_text(text: np.ndarray, content: np.ndarray) -> np.ndarray:
    """A number for each pair of a text and a content."""
    return words.mix(text.astype(np.uint64)) ^ content.view(np.uint64)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, words.Words]]:
    """Rows of ``id, text, ...`` in portions of bounded size, with their words."""
    for batch in batches:
        for start, stop in words.slices(batch.column(1)):
            rows = batch.slice(start, stop - start)
            yield rows, words.split(rows.column(1), words.SPACED, fold=False)


def _anchors(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found in _slices(batches):
            own = segments(found, window)
            ids = rows.column(0).take(pa.array(own.text[own.first]))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(own.anchor[own.first]), pa.array(own.content[own.first])], names=["id", "anchor", "content"]
            )

    return run


def _pieces(window: int):
    """The words of the segments that ``wanted`` lists, or the hashes of their windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found in _slices(batches):
            own, wanted = segments(found, window), rows.column(2)
            sizes = wanted.value_lengths().to_numpy(zero_copy_only=False)
            items = wanted.flatten()
            listed = _of_text(np.repeat(np.arange(len(rows)), sizes), items.field("content").to_numpy())
            order = np.argsort(listed)
            key = _of_text(own.text, own.content)
            at = np.minimum(np.searchsorted(listed, key, sorter=order), len(listed) - 1)
            pick = np.flatnonzero(own.first & (listed[order[at]] == key))
            many = items.field("many").to_numpy(zero_copy_only=False)[order[at[pick]]]
            for crowded in (False, True):
                part = pick[many == crowded]
                n = own.size[part] if crowded else np.ones(len(part), np.int64)
                row, bit = np.repeat(part, n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                start = own.start[row] + bit
                length = np.full(len(row), window) if crowded else own.size[row] + window - 1
                ends = np.concatenate(([0], np.cumsum(length)))
                within = np.arange(ends[-1]) - np.repeat(ends[:-1] - start, length)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0).take(pa.array(own.text[row])),
                        pa.array(own.anchor[row]),
                        pa.array(own.content[row]),
                        pa.array((start - found.first[own.text[row]]).astype(np.int32)),
                        pa.array(bit.astype(np.int32)),
                        pa.array(words.run_hashes(found.hashes, start, window).view(np.int64), mask=np.full(len(row), not crowded)),
                        pa.nulls(len(row), pa.list_(pa.int64()))
                        if crowded
                        else pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found.hashes[within].view(np.int64))),
                    ],
                    names=["id", "anchor", "content", "start", "bit", "window", "words"],
                )

    return run


def first_windows(pieces: list[np.ndarray], window: int) -> list[int]:
    """For each piece of text, given in the order of the corpus, a mask of its windows that
    occur nowhere before, neither in an earlier piece nor in this one."""
    sizes = np.array([len(p) for p in pieces])
    vocabulary, numbers = np.unique(np.concatenate(pieces), return_inverse=True)
    opens = np.cumsum(sizes + 1) - sizes - 1
    sequence = np.zeros(int(sizes.sum()) + len(pieces), np.int64)
    sequence[np.arange(len(numbers)) + np.repeat(np.arange(len(pieces)), sizes)] = numbers + 1
    n = sizes - window + 1
    piece = np.repeat(np.arange(len(pieces)), n)
    bit = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    places = opens[piece] + bit
    index = FmIndex(sequence, len(vocabulary) + 1)
    low, high = index.search(sliding_window_view(sequence, window)[places])
    low, one = np.unique(low, return_index=True)
    count = high[one] - low
    before = np.cumsum(count) - count
    occurrences = index.locate(np.repeat(low - before, count) + np.arange(count.sum()))
    fresh = np.isin(places, np.minimum.reduceat(occurrences, before))
    return np.bitwise_or.reduceat(np.where(fresh, 1 << bit, 0), np.cumsum(n) - n).tolist()


def _search(window: int):
    """Masks of pieces that come sorted by anchor; all of one anchor are in one shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for row in zip(*(batch.column(i).to_numpy(zero_copy_only=False) for i in range(5))):
                if held >= SHARD_WORDS and row[1] != rows[-1][1]:
                    yield searched(rows)
                    rows, held = [], 0
                rows.append(row)
                held += len(row[4])
        if rows:
            yield searched(rows)

    def searched(rows: list[tuple]) -> pa.RecordBatch:
        rows = sorted(rows, key=lambda row: (row[0], row[3]))
        masks = first_windows([row[4].view(np.uint64) for row in rows], window)
        columns = [row[0] for row in rows], [row[2] for row in rows], masks
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["id", "content", "mask"])

    return run


def _cleaned(window: int):
    """Texts without the words of all windows that ``kept`` does not list."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found in _slices(batches):
            own, kept = segments(found, window), rows.column(2)
            sizes = kept.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            items = kept.flatten()
            listed = _of_text(np.repeat(np.arange(len(rows)), sizes), items.field("content").to_numpy())
            listed, which = np.unique(listed, return_inverse=True)
            masks = np.zeros(len(listed) + 1, np.int64)
            np.bitwise_or.at(masks, which, items.field("mask").to_numpy())
            key = _of_text(own.text, own.content)
            at = np.searchsorted(listed, key)
            listed = np.append(listed, np.uint64(0))
            mask = np.where(own.first & (listed[at] == key), masks[at], 0)
            mask[rows.column(0).is_null().to_numpy(zero_copy_only=False)[own.text]] = EVERY_WINDOW
            row = np.repeat(np.arange(len(own.size)), own.size)
            bit = np.arange(len(row)) - np.repeat(np.cumsum(own.size) - own.size, own.size)
            gone = (own.start[row] + bit)[(mask[row] >> bit) & 1 == 0]
            edges = np.zeros(len(found.hashes) + window + 1, np.int64)
            np.add.at(edges, gone, 1)
            np.add.at(edges, gone + window, -1)
            yield _without(rows, found, np.cumsum(edges)[: len(found.hashes)] > 0)

    return run


def _without(rows: pa.RecordBatch, found: words.Words, gone: np.ndarray) -> pa.RecordBatch:
    first = found.first
    texts = []
    for text, a, b in zip(rows.column(1), first, first[1:]):
        own = (text.as_py() or "").encode().split()  # for bytes, blanks are the same as for SPACED
        texts.append(b" ".join(compress(own, ~gone[a:b]) if gone[a:b].any() else own).decode())
    new = np.zeros(len(gone) + 1, bool)
    new[first] = True  # a span ends with its text
    opens = np.flatnonzero(gone & (new[:-1] | ~np.concatenate(([False], gone[:-1]))))
    closes = np.flatnonzero(gone & (new[1:] | ~np.concatenate((gone[1:], [False])))) + 1
    text = np.searchsorted(first, opens, side="right") - 1
    spans = pa.StructArray.from_arrays(
        [pa.array((x - first[text]).astype(np.int32)) for x in (opens, closes)], fields=list(_SPANS.value_type)
    )
    n_gone = np.diff(np.concatenate(([0], np.cumsum(gone)))[first])
    return pa.RecordBatch.from_arrays(
        [
            rows.column(0),
            pa.array(np.diff(first)),
            pa.array(n_gone),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(opens, first), pa.int32()), spans),
            pa.array(texts, pa.string()),
        ],
        names=["id", "n_words", "n_removed", "spans", "text"],
    )


def kept_segments(spark: SparkSession, texts: DataFrame, window: int) -> DataFrame:
    """``id, content, mask``: what each document of ``id, text`` has first, and which windows of it."""
    runs = texts.where("id is not null").mapInArrow(_anchors(window), "id long, anchor long, content long")
    alike = F.col("low") == F.col("high")
    by_anchor = runs.groupBy("anchor").agg(F.min("id").alias("id"), F.min("content").alias("low"), F.max("content").alias("high"))
    by_anchor = stored(
        spark,
        by_anchor.select(
            F.when(alike, F.col("id")).alias("id"), F.when(alike, F.col("low")).alias("content"), F.when(~alike, F.col("anchor")).alias("anchor")
        ),
        "anchors",
    )
    alone = by_anchor.where("anchor is null").select("id", "content", F.lit(EVERY_WINDOW).cast("long").alias("mask"))
    varied = sized(by_anchor.where("anchor is not null").select("anchor"), most=MOST_ANCHORS)
    firsts = stored(spark, runs.join(varied, "anchor").groupBy("anchor", "content").agg(F.min("id").alias("id")), "firsts")
    many = stored(spark, firsts.groupBy("anchor").count().where(F.col("count") > MOST_SEGMENTS).select("anchor", F.lit(True).alias("many")), "crowded")
    wanted = (
        firsts.join(sized(many), "anchor", "left")
        .groupBy("id")
        .agg(F.collect_list(F.struct("content", F.coalesce("many", F.lit(False)).alias("many"))).alias("wanted"))
    )
    pieces = stored(
        spark,
        texts.join(wanted, "id")
        .select("id", "text", "wanted")
        .mapInArrow(
            _pieces(window), "id long, anchor long, content long, start int, bit int, window long, words array<long>"
        ),
        "pieces",
    )
    sharded = pieces.where("words is not null").select("id", "anchor", "content", "start", "words")
    searched = sharded.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_search(window), "id long, content long, mask long")
    crowded = (
        pieces.where("words is null")
        .groupBy("anchor", "window")
        .agg(F.min(F.struct("id", "start", "content", "bit")).alias("x"))
        .select("x.id", "x.content", F.expr("shiftleft(1L, x.bit)").alias("mask"))
    )
    return alone.union(searched).union(crowded)


def drop_repeats(
    spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20
) -> DataFrame:
    """``docs`` without the words of any ``window`` words in a row that also stand earlier.

    Earlier is a smaller id, or a place further up in the same text; passages are compared as
    they were before any removal. Returns one row per row of ``docs``: the id, ``n_words``,
    ``n_removed``, ``spans`` (removed words as ``start, end`` word numbers, end exclusive) and
    ``text`` (the other words, joined by blanks). Words are runs of characters other than white
    space. A null text is empty. A row without an id is compared with no other and stays whole.
    A passage that several rows of one id share stays in one of them at least, and equal rows
    are treated alike. Ids must be integers.
    """
    texts = pick(docs, id=id_col, text=text_col).withColumn("id", F.col("id").cast("long"))
    kept = kept_segments(spark, texts, window).groupBy("id").agg(F.collect_list(F.struct("content", "mask")).alias("kept"))
    schema = "id long, n_words long, n_removed long, spans array<struct<start:int,end:int>>, text string"
    return texts.join(kept, "id", "left").select("id", "text", "kept").mapInArrow(_cleaned(window), schema).withColumnRenamed("id", id_col)
