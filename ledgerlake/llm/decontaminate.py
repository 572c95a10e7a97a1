"""Finding benchmark passages in training text.

Each task turns its documents into shards of a few megabytes and builds a full-text
index (``fm_index``) over the words of each shard. All benchmark phrases are searched
backwards in it at once, their occurrences are located, and overlapping ones are merged
into spans to remove. Documents are never shuffled; only the phrases travel.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import words
from ledgerlake.llm.fm_index import FmIndex
from ledgerlake.llm.frames import pick, stored

SHARD_BYTES = 1 << 20
# Benchmark text searched in one pass; more is searched in further passes.
BLOCK_BYTES = 16 << 20
PHRASES_AT_ONCE = 1 << 17

_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_SCHEMA = "id {id}, text string, n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int>>"


@dataclass
class PhraseSet:
    """Distinct phrases of one length: where each starts in the benchmark's words, and the
    items that have it, ``items[first[i]:first[i + 1]]`` for phrase ``i``."""

    length: int
    starts: np.ndarray
    first: np.ndarray
    items: np.ndarray


@dataclass
class Phrases:
    """Distinct windows of benchmark items as word numbers, grouped by length."""

    vocabulary: np.ndarray  # sorted word hashes; the word at place i has number i + 1
    numbers: np.ndarray  # all words of all items
    sets: list[PhraseSet]  # shortest first
    items: np.ndarray


def _hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and how many each text has."""
    found = [words.split(texts.slice(a, b - a), words.ALPHANUMERIC) for a, b in words.slices(texts)]
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate([f.hashes for f in found]), np.concatenate([np.diff(f.first) for f in found])


def phrases_of(ids: list[str], texts: list[str | None], window: int) -> Phrases:
    """Every run of ``window`` words of each text; a shorter text is one phrase."""
    names, owner = np.unique(np.array(ids, dtype=object), return_inverse=True) if ids else (np.array([]), np.empty(0, np.int64))
    hashes, sizes = _hashed_words(pa.array(texts, pa.string()))
    vocabulary, numbers = np.unique(hashes, return_inverse=True)
    begins = np.cumsum(sizes) - sizes
    lengths = np.minimum(sizes, window)
    sets = []
    for length in np.unique(lengths[lengths > 0]).tolist():
        own = np.flatnonzero(lengths == length)
        n = sizes[own] - length + 1
        starts = np.arange(n.sum()) + np.repeat(begins[own] - np.cumsum(n) + n, n)
        _, one, phrase = np.unique(words.run_hashes(hashes, starts, length), return_index=True, return_inverse=True)
        pairs = np.unique(phrase * len(names) + np.repeat(owner[own], n))
        first = np.searchsorted(pairs, np.arange(len(one) + 1) * len(names))
        sets.append(PhraseSet(length, starts[one], first, (pairs % len(names)).astype(np.int32)))
    return Phrases(vocabulary, (numbers + 1).astype(np.int32), sets, names)


def _indexed_words(numbers: np.ndarray, first: np.ndarray, shortest: int) -> np.ndarray:
    """Places of words in runs that could hold a phrase: known words of one text, at least
    as many as the shortest phrase has."""
    known = numbers > 0
    opens = known.copy()
    opens[1:] &= ~known[:-1]
    inner = first[first < len(known)]
    opens[inner] = known[inner]
    run = np.cumsum(opens)
    run[~known] = 0
    return np.flatnonzero(known & (np.bincount(run)[run] >= shortest))


def find_phrases(found: words.Words, phrases: Phrases) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Which words of a shard lie in a phrase, and (text, item) pairs that occur."""
    hit = np.zeros(len(found.hashes) + 1, np.int64)
    pairs: list[tuple[np.ndarray, np.ndarray]] = []
    if not phrases.sets or not len(found.hashes):
        return hit[:-1] > 0, pairs
    at = np.minimum(np.searchsorted(phrases.vocabulary, found.hashes), len(phrases.vocabulary) - 1)
    numbers = np.where(phrases.vocabulary[at] == found.hashes, at + 1, 0)
    places = _indexed_words(numbers, found.first, phrases.sets[0].length)
    if not len(places):
        return hit[:-1] > 0, pairs
    text_of = np.searchsorted(found.first, np.arange(len(numbers)), side="right") - 1
    # A 0 goes between words that are not neighbours in one text, and after the last.
    gaps = np.concatenate(((np.diff(places) > 1) | (np.diff(text_of[places]) > 0), [True]))
    slots = np.arange(len(places)) + np.concatenate(([0], np.cumsum(gaps)[:-1]))
    sequence = np.zeros(slots[-1] + 2, np.int64)
    sequence[slots] = numbers[places]
    word_at = np.zeros(len(sequence), np.int64)
    word_at[slots] = places
    index = FmIndex(sequence, len(phrases.vocabulary) + 1)
    for own, at in ((own, at) for own in phrases.sets for at in range(0, len(own.starts), PHRASES_AT_ONCE)):
        starts = own.starts[at : at + PHRASES_AT_ONCE]
        low, high = index.search(phrases.numbers[starts[:, None] + np.arange(own.length)])
        seen = np.flatnonzero(high > low)
        if not len(seen):
            continue
        count = (high - low)[seen]
        row = np.repeat(low[seen] - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())
        start = word_at[index.locate(row)]
        np.add.at(hit, start, 1)
        np.add.at(hit, start + own.length, -1)
        text, phrase = np.unique(np.stack((text_of[start], np.repeat(seen + at, count))), axis=1)
        n = own.first[phrase + 1] - own.first[phrase]
        item = np.arange(n.sum()) + np.repeat(own.first[phrase] - np.cumsum(n) + n, n)
        pairs.append((np.repeat(text, n), own.items[item]))
    return np.cumsum(hit)[:-1] > 0, pairs


def _search(block, keep_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = block.value
        for batch in batches:
            for start, stop in words.slices(batch.column(1), SHARD_BYTES):
                yield _searched(batch.slice(start, stop - start), phrases, keep_text)

    return run


def _searched(rows: pa.RecordBatch, phrases: Phrases, keep_text: bool) -> pa.RecordBatch:
    texts = rows.column(1)
    found = words.split(texts, words.ALPHANUMERIC)
    hit, pairs = find_phrases(found, phrases)
    data, offsets = words.text_bytes(texts)
    earlier_items, earlier_spans = rows.column(4), rows.column(5)
    n_hit = np.zeros(len(rows), np.int64)
    items: list[list[str]] = [x or [] for x in earlier_items.to_pylist()]
    spans: list[list[dict]] = [x or [] for x in earlier_spans.to_pylist()]
    new: dict[int, set] = {}
    for text, item in pairs:
        for t, i in set(zip(text.tolist(), item.tolist())):
            new.setdefault(t, set()).add(i)
    for t, own in new.items():
        a, b = found.first[t], found.first[t + 1]
        # Places in characters: bytes that continue a character do not count.
        character = np.concatenate(([0], np.cumsum((data[offsets[t] : offsets[t + 1]] & 0xC0) != 0x80)))
        starts, ends = character[found.starts[a:b] - offsets[t]], character[found.ends[a:b] - offsets[t]]
        mark = hit[a:b].copy()
        for span in spans[t]:
            mark |= (starts >= span["start"]) & (ends <= span["end"])
        edges = np.flatnonzero(np.diff(np.concatenate(([0], mark.view(np.int8), [0]))))
        spans[t] = [{"start": int(starts[i]), "end": int(ends[j - 1])} for i, j in zip(edges[::2], edges[1::2])]
        items[t] = sorted({*items[t], *(str(phrases.items[i]) for i in own)})
        n_hit[t] = mark.sum()
    for t in np.flatnonzero(n_hit == 0):
        n_hit[t] = rows.column(3)[int(t)].as_py()
    return pa.RecordBatch.from_arrays(
        [
            rows.column(0),
            texts if keep_text else pa.nulls(len(rows), pa.string()),
            pa.array(np.diff(found.first)),
            pa.array(n_hit),
            pa.array(items, pa.list_(pa.string())),
            pa.array(spans, _SPANS),
        ],
        names=["id", "text", "n_words", "n_hit", "items", "spans"],
    )


def find_benchmark_text(
    spark: SparkSession,
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
) -> DataFrame:
    """Mark the words of ``docs`` that repeat ``window`` consecutive words of a benchmark item.

    Returns one row per row of ``docs``: the id, ``n_words``, ``n_hit`` (words inside an
    occurrence), ``items`` (ids of the items that occur, as sorted strings) and ``spans``
    (merged occurrences as ``start, end`` characters, end exclusive). Words are runs of
    digits, letters and characters beyond ASCII, with A-Z lower-cased. An item of fewer
    words than the window must occur whole. Null or wordless texts and items without an
    id match nothing; repeated rows keep a result each, repeated items count once.
    """
    items = pick(benchmark, item=item_col, text=item_text_col).where("item is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    rows = pick(docs, id=id_col, text=text_col).select(
        "id",
        "text",
        F.lit(0).cast("long").alias("n_words"),
        F.lit(0).cast("long").alias("n_hit"),
        F.array().cast("array<string>").alias("items"),
        F.array().cast("array<struct<start:int,end:int>>").alias("spans"),
    )
    schema = _SCHEMA.format(id=rows.schema["id"].dataType.simpleString())
    for n in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == n)
        own = part.select(F.col("item").cast("string"), "text").collect()
        block = spark.sparkContext.broadcast(phrases_of([r[0] for r in own], [r[1] for r in own], window))
        last = n == blocks - 1
        rows = rows.mapInArrow(_search(block, keep_text=not last), schema)
        rows = rows if last else stored(spark, rows, "searched")
    return rows.select(F.col("id").alias(id_col), "n_words", "n_hit", "items", "spans")
