"""Each operator over its whole table, as functions of a session and a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import fill_in_middle
from ledgerlake.llm.decontaminate import find_benchmark_text
from ledgerlake.llm.importance import resample
from ledgerlake.llm.language_id import identify_language, labelled_sample, train
from ledgerlake.llm.license_scan import find_licenses
from ledgerlake.llm.line_dedup import drop_boilerplate
from ledgerlake.llm.packing import pack_documents, tokens_crc32
from ledgerlake.llm.personal_data import KINDS, find_personal_data
from ledgerlake.llm.substring_dedup import drop_repeats
from ledgerlake.llm.top_k import exact_top_k
from ledgerlake.llm.url_filter import judge_urls
from ledgerlake.llm.warc import read_archives, write_archives
from ledgerlake.session import new_work_dir

ALLOWED = ["org/", "com/fr/"]
BLOCKED = ["example.org/es/", "example.org/en/1", "com/de/"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out() -> Column:
    """Documents never used for training: a quarter, chosen by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that each document is a copy of, and the licences that it names."""
    return find_licenses(spark, table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    found = find_benchmark_text(spark, table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = find_personal_data(spark, table(spark, folder, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(joined(of(*KINDS)), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = table(spark, folder, "documents")
    model = train(*labelled_sample(docs.where(~held_out())))
    found = identify_language(spark, docs.select("doc_id", "text", held_out().alias("held_out")), model)
    return found.select("doc_id", "held_out", F.col("language").alias("lang_pred"), "score", "rejected")


def lines_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats."""
    return drop_boilerplate(spark, table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 1024 tokens."""
    pieces = pack_documents(spark, table(spark, folder, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "piece", "start", "length", tokens_crc32("tokens").alias("ids_crc32"), "sequence_id", "offset"
    )


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    found = judge_urls(spark, table(spark, folder, "pages").select("page_id", "url"), ALLOWED, BLOCKED)
    return found.select("page_id", "host", "path", "rule", "verdict")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = table(spark, folder, "embeddings")
    found = exact_top_k(spark, vectors.where("vec_id % 100 = 0"), vectors, k=10, vector_col="embedding")
    return found.select("query_id", "rank", "vec_id", "score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives say of each page after writing all of them and reading them back."""
    archives = write_archives(spark, table(spark, folder, "pages"), new_work_dir(spark, "archives"))
    return read_archives(archives, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 20 words that stand earlier."""
    found = drop_repeats(spark, table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def documents_filled_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged, with digests of the result and of the restored text."""
    plan = fill_in_middle.planned(table(spark, folder, "documents"))
    return fill_in_middle.digests(fill_in_middle.rearranged(plan)).select(
        F.col("id").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"
    )


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A draw of 5 % of the documents that resembles the benchmark."""
    found = resample(spark, table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
