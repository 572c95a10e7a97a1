"""Rearranging documents so that a model learns to fill in a middle part.

A text is cut at two places into prefix, middle and suffix, which are put in another order
with a marker before each. Parts travel as pieces of bounded length, keyed by document and
place; a partitioned sort brings each document's pieces together in output order, and they
are streamed into the result, so no text has to be held whole. Sorting the same pieces by
where they belong in the original restores it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlake.llm.frames import pick

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# The order of the parts in each form, and of the parts in the original.
ORDERS = {"plain": (), "psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
ORIGINAL = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
PIECE_CHARS = 1 << 14
ROWS_AT_ONCE = 256

_PLAN = "id {id}, key long, n long, form string, prefix_chars long, middle_chars long"
_PIECE = _PLAN + ", place int, piece string"
_PLACED = _PIECE + ", part int, output_sha256 string, copies int"
_DIGESTS = _PLAN + ", output_sha256 string, restored_sha256 string"


def planned(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, percent: int = 90, percent_spm: int = 20
) -> DataFrame:
    """``id, key, text`` of each document and how it will be rearranged.

    ``n`` counts characters. ``form`` is ``psm`` or ``spm``, for the order of the parts, or
    ``plain`` for a text that is left as it is: one that is empty or holds a marker, and all
    but ``percent`` of the rest. Both cuts and the form follow from the id alone. ``key``
    tells texts of one id apart; a null text is empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")), 256)

    def number(i: int) -> Column:
        return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")

    cuts = [number(i) % (F.col("n") + 1) for i in (0, 1)]
    marked = F.lit(False)
    for marker in ORIGINAL:
        marked = marked | F.contains("text", F.lit(marker))
    plain = (F.col("n") == 0) | marked | (number(2) % 100 >= percent)
    rows = pick(docs, id=id_col, text=text_col).select("id", text.alias("text")).withColumn("n", F.length("text").cast("long"))
    rows = rows.withColumn("form", F.when(plain, "plain").when(number(3) % 100 < percent_spm, "spm").otherwise("psm"))
    cut = F.col("form") != "plain"
    return rows.select(
        "id",
        F.xxhash64("text").alias("key"),
        "n",
        "form",
        F.when(cut, F.least(*cuts)).alias("prefix_chars"),
        F.when(cut, F.greatest(*cuts) - F.least(*cuts)).alias("middle_chars"),
        "text",
    )


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            rows, places, pieces = [], [], []
            forms, first, second, texts = (part.column(i).to_pylist() for i in (3, 4, 5, 6))
            for row, (form, a, m, text) in enumerate(zip(forms, first, second, texts)):
                own = [text[i : i + PIECE_CHARS] for i in range(0, len(text), PIECE_CHARS)] if form == "plain" else []
                if form != "plain":
                    parts = {PREFIX: (0, a), MIDDLE: (a, a + m), SUFFIX: (a + m, len(text))}
                    for marker in ORDERS[form]:
                        low, high = parts[marker]
                        own.append(marker)
                        own += [text[i : min(i + PIECE_CHARS, high)] for i in range(low, high, PIECE_CHARS)]
                own = own or [""]
                rows += [row] * len(own)
                places += range(len(own))
                pieces += own
            plan = part.select(range(6)).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*plan.columns, pa.array(places, pa.int32()), pa.array(pieces, pa.string())],
                names=[*plan.schema.names, "place", "piece"],
            )


def rearranged(plan: DataFrame) -> DataFrame:
    """The rearranged texts of ``planned`` documents as pieces: the plan's columns but the text,
    ``place`` (from 0) and ``piece``. Each marker is a piece of its own. The pieces of a document
    stand together in one partition, in order; equal rows have their pieces side by side."""
    kind = plan.schema["id"].dataType.simpleString()
    pieces = plan.select("id", "key", "n", "form", "prefix_chars", "middle_chars", "text").mapInArrow(
        _pieces, _PIECE.format(id=kind)
    )
    return pieces.repartition("id", "key").sortWithinPartitions("id", "key", "place")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, ROWS_AT_ONCE):
        columns = [pa.array(values, field.type) for values, field in zip(zip(*some), schema)]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


def _own_pieces(rows: Iterator[tuple]) -> Iterator[tuple[tuple, bool]]:
    """Each piece of a document once, and whether it only repeats the one before for an equal row."""
    last = None
    for row in rows:
        yield row, row[6] == last
        last = row[6]


def _output_digests(schema: pa.Schema):
    """Digest each document in output order, and say of every piece which part it belongs to."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, rows in groupby(_rows(batches), key=lambda row: row[:2]):
            digest, part, copies = hashlib.sha256(), 0, 0
            for row, repeated in _own_pieces(rows):
                copies += row[6] == 0
                if repeated:
                    continue
                digest.update(row[7].encode())
                if row[3] != "plain" and row[7] in ORIGINAL:
                    part = ORIGINAL[row[7]]
                else:
                    yield *row, part, None, None
            yield *row[:7], "", len(ORIGINAL), digest.hexdigest(), copies

    return lambda batches: _batches(placed(batches), schema)


def _restored_digests(schema: pa.Schema):
    def restored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, rows in groupby(_rows(batches), key=lambda row: row[:2]):
            digest = hashlib.sha256()
            for row in rows:
                digest.update(row[7].encode())
            for _ in range(row[10]):
                yield *row[:6], row[9], digest.hexdigest()

    return lambda batches: _batches(restored(batches), schema)


def digests(pieces: DataFrame) -> DataFrame:
    """SHA-256 of every rearranged text, and of the original restored from it.

    ``pieces`` are those of ``rearranged``. Returns a row per document: the plan's columns,
    ``output_sha256`` and ``restored_sha256``. The original is put together again from the
    pieces of the output alone: the markers say which part follows.
    """
    kind = pieces.schema["id"].dataType.simpleString()
    placed, result = (StructType.fromDDL(x.format(id=kind)) for x in (_PLACED, _DIGESTS))
    return (
        pieces.mapInArrow(_output_digests(to_arrow_schema(placed)), placed)
        .sortWithinPartitions("id", "key", "part", "place")
        .mapInArrow(_restored_digests(to_arrow_schema(result)), result)
    )


def texts(pieces: DataFrame) -> DataFrame:
    """The plan's columns and the whole ``output`` of every rearranged text of ``rearranged``."""
    kind = pieces.schema["id"].dataType.simpleString()
    result = StructType.fromDDL((_PLAN + ", output string").format(id=kind))
    schema = to_arrow_schema(result)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, rows in groupby(_rows(batches), key=lambda row: row[:2]):
            own, copies = [], 0
            for row, repeated in _own_pieces(rows):
                copies += row[6] == 0
                own += [] if repeated else [row[7]]
            for _ in range(copies):
                yield *row[:6], "".join(own)

    return pieces.mapInArrow(lambda batches: _batches(joined(batches), schema), result)
