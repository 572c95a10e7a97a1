"""Recognising licence texts by the digest of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, who holds the copyright
and a few spellings. The canonical form removes those differences, so that a join on its
digest finds every copy, however many licences are known. What is looked up is always an
entire text: the whole document, and each of its lines, where short notices stand.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.frames import pick, sized, stored

# Short notices that name a licence, as they stand in a line of their own.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.",
    ],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
}

# Words that follow "copyright" in the terms of licences, but not in the name of a holder.
LEGAL = [
    "and", "are", "disclaimer", "doctrines", "holders?", "if", "infringement", "interests?", "laws?", "licen[sc]es?",
    "notices?", "of", "on", "or", "owners?", "ownership", "permission", "resulting", "statement", "the software",
    "the library", "the program", "treaty",
]

END = "END OF TERMS AND CONDITIONS"

# Words that may stand for one another in copies of a licence: found as, read as.
SPELLINGS = {
    "licence": "license",
    "sub license": "sublicense",
    "non infringement": "noninfringement",
    "merchantibility": "merchantability",
    "copyright owner": "copyright holder",
    "http ": "https ",
}


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license`` and ``text`` of the licences that come with this package: file headers and
    short licences, and complete texts, also without the advice that follows their terms."""
    files = sorted((Path(__file__).parent / "licenses").rglob("*.txt"))
    rows = [(f.stem, f.read_text(encoding="utf-8")) for f in files]
    rows += [(name, terms + END) for name, text in rows for terms, end, _ in [text.partition(END)] if end]
    return spark.createDataFrame(rows + [(k, t) for k, texts in NOTICES.items() for t in texts], "license string, text string")


def canonical(text: Column) -> Column:
    """Lower case, without title, copyright lines and reserved rights, as words with one blank
    between them."""
    sign = r"copyright:?[ \t]*(\(c\)|©|[<\[]|[0-9])|\(c\)|©"
    # A line that names a holder; text that was wrapped before "copyright holders" is none.
    holder = rf"(?m)^[^\p{{L}}\p{{N}}(©\n]*({sign}|copyright:?[ \t]+(?!({'|'.join(LEGAL)})\b)\p{{L}})[^\n]*$"
    reserved = r"(?m)^[^\p{L}\p{N}\n]*all rights reserved[^\p{L}\p{N}\n]*$"
    # A short first line that ends with "license" or an abbreviation, if more text follows.
    title = r"\A[^\p{L}\p{N}]*([\p{L}\p{N}.+-]+[ \t]+){1,6}licen[sc]e([ \t]*\([\p{L}\p{N} .+-]+\))?[^\p{L}\p{N}\n(]*\n(?=[^\p{L}\p{N}]*[\p{L}\p{N}])"
    text = F.lower(text)
    for line in (holder, reserved, title):
        text = F.regexp_replace(text, line, " ")
    text = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    for found, read in SPELLINGS.items():
        text = F.replace(text, F.lit(found), F.lit(read))
    return text


def license_digest(text: Column) -> Column:
    """Digest of the canonical form; null if nothing is left of the text."""
    form = canonical(text)
    return F.when(form != "", F.sha2(form, 256))


def _start(text: Column) -> Column:
    """Up to three characters of the first word, which the canonical form leaves as they are."""
    return F.regexp_extract(text, r"[\p{L}\p{N}]{1,3}", 0)


def find_licenses(
    spark: SparkSession,
    docs: DataFrame,
    known: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Licences that documents consist of or name.

    ``known`` has ``license`` and ``text``; without it the package's own are used. Returns one
    row per row of ``docs``: the id, ``license`` (the whole text is a copy of it, else null;
    the first by name if several share a text), ``notices`` (sorted licences of which a
    line is an entire copy) and ``digest``. Null texts, and texts without a letter or digit,
    have a null digest and match nothing. Repeated rows are treated alike.
    """
    known = known if known is not None else known_licenses(spark)
    known = (
        known.select(license_digest(F.col("text")).alias("digest"), _start(canonical(F.col("text"))).alias("start"), "license")
        .where("digest is not null")
        .groupBy("digest", "start")
        .agg(F.min("license").alias("license"))
    )
    known = sized(stored(spark, known, "licenses"))
    texts = pick(docs, id=id_col, text=text_col).withColumn("key", F.xxhash64("id", "text"))
    # Only lines that start like a known text are worth a digest.
    lines = texts.select("key", F.explode(F.array_distinct(F.split("text", "\n"))).alias("line"))
    lines = lines.withColumn("start", _start(F.lower("line"))).join(F.broadcast(known.select("start").distinct()), "start", "left_semi")
    notices = (
        lines.select("key", license_digest(F.col("line")).alias("digest"))
        .join(known, "digest")
        .groupBy("key")
        .agg(F.array_sort(F.collect_set("license")).alias("notices"))
    )
    notices = stored(spark, notices, "notices")
    return (
        texts.select("id", "key", license_digest(F.col("text")).alias("digest"))
        .join(known, "digest", "left")
        .join(sized(notices), "key", "left")
        .select(
            F.col("id").alias(id_col),
            "license",
            F.coalesce("notices", F.array().cast("array<string>")).alias("notices"),
            "digest",
        )
    )
