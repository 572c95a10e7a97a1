"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps, with the
columns of ``documents``; the last returns the pieces of packed sequences. ``run`` applies
all stages to the documents of a folder of tables and writes each result before the next
stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.decontaminate import find_benchmark_text
from ledgerlake.llm.frames import stored
from ledgerlake.llm.language_id import identify_language, labelled_sample, train
from ledgerlake.llm.line_dedup import drop_boilerplate
from ledgerlake.llm.near_dedup import near_duplicates
from ledgerlake.llm.packing import pack_documents
from ledgerlake.llm.queries import held_out, table, tokenizer_file


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """Only the ``used`` columns, and all others as one, where no operator can replace them."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(*rest).alias("others"))


def put_back(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, after ``set_aside``."""
    own = found.schema["others"].dataType.names
    return found.select(*(F.col("others").getField(c).alias(c) if c in own else F.col(c) for c in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or in no language that the labelled ones have."""
    model = train(*labelled_sample(docs.where(~held_out())))
    return put_back(identify_language(spark, set_aside(docs, "text"), model).where("not rejected"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that a source repeats, all but the first time, and documents of which
    nothing else is left."""
    found = drop_boilerplate(spark, set_aside(docs, "doc_id", "source", "text", "n_chars"), keep_first=True)
    found = found.where("dropped_lines = 0 or trim(text) != ''")
    return put_back(found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)), docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, once if it is repeated."""
    found = stored(spark, near_duplicates(spark, docs), "groups")
    left = docs.join(found.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
    repeated = stored(spark, found.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return left
    once = left.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return left.join(repeated, "doc_id", "left_anti").select(docs.columns).union(once)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    found = find_benchmark_text(spark, docs, table(spark, folder, "benchmark")).where("n_hit > 0")
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise what is left and pack it into training sequences."""
    return pack_documents(spark, docs, tokenizer_file())


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Packed sequences of the documents in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, folder), f"stage-{name}")
    return docs
