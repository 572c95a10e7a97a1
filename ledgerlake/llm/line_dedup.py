"""Removing lines that a site repeats on many of its pages.

A line's ratio is the share of its site's pages that contain it. Lines above a set ratio are
menus, notices and other boilerplate, and are dropped from all pages. Copies of a page count
as one page, so that a site full of copies does not lose its content; those are a matter for
document deduplication. The ratio decides on sites of every size; a line only has to be
repeated at all.

Lines are counted and looked up as hashes, one row for each line of a page. A site with most
of the pages, or a line on all of them, is thus spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.frames import pick, sized, stored


def _line_keys(text: Column) -> Column:
    """Hashes of the lines of a text, blanks at their ends aside."""
    return F.transform(F.split(text, "\n"), lambda line: F.xxhash64(F.trim(line)))


def boilerplate_lines(
    spark: SparkSession, pages: DataFrame, most: float = 0.05, least_pages: int = 2
) -> DataFrame:
    """``site, line, first`` of lines on more than ``most`` of a site's pages, and on
    ``least_pages`` or more.

    ``pages`` has ``id, site, text``; ``line`` is a hash and ``first`` the smallest id that has
    the line.
    """
    copies = (
        pages.where("site is not null and text is not null")
        .select("site", "id", F.xxhash64("text").alias("page"), F.array_distinct(_line_keys(F.col("text"))).alias("lines"))
        .groupBy("site", "page")
        .agg(F.min("id").alias("id"), F.first("lines").alias("lines"))
    )
    copies = stored(spark, copies, "pages")
    totals = stored(spark, copies.groupBy("site").agg(F.count("page").alias("pages")), "sites")
    return (
        copies.select("site", "id", F.explode("lines").alias("line"))
        .where(F.col("line") != F.xxhash64(F.lit("")))
        .groupBy("site", "line")
        .agg(F.count("line").alias("n"), F.min("id").alias("first"))
        .where(F.col("n") >= least_pages)
        .join(sized(totals), "site")
        .where(F.col("n") > most * F.col("pages"))
        .select("site", "line", "first")
    )


def _without(lines: Column, gone: Column) -> Column:
    """``lines`` without those at the sorted places ``gone``: the stretches between them."""

    def stretches(lines: Column) -> Column:
        ends = F.concat(gone, F.array(F.size(lines)))
        starts = F.concat(F.array(F.lit(0)), F.transform(gone, lambda place: place + 1))
        return F.flatten(F.zip_with(starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)))

    # As the argument of a function, the lines are split once and not for every stretch.
    return F.get(F.transform(F.array(lines), stretches), F.lit(0))


def drop_boilerplate(
    spark: SparkSession,
    docs: DataFrame,
    id_col: str = "doc_id",
    site_col: str = "source",
    text_col: str = "text",
    most: float = 0.05,
    least_pages: int = 2,
    keep_first: bool = False,
) -> DataFrame:
    """``docs`` with boilerplate lines taken out of the text, and ``dropped_lines`` appended.

    See ``boilerplate_lines`` for ``most`` and ``least_pages``. With ``keep_first``, every line
    stays on the page with the smallest id that has it. Pages without a site or a text are
    returned as they are; empty lines are never dropped. Repeated rows are treated alike. A
    column named ``dropped_lines`` is replaced.
    """
    pages = pick(docs, id=id_col, site=site_col, text=text_col)
    found = stored(spark, boilerplate_lines(spark, pages, most, least_pages), "boilerplate")
    page = F.xxhash64("id", "site", "text").alias("page")
    lines = pages.where("site is not null").select("id", "site", page, F.posexplode(_line_keys(F.col("text"))).alias("place", "line"))
    met = lines.join(sized(found), ["site", "line"])
    if keep_first:
        met = met.where(F.col("id").isNull() | (F.col("id") != F.col("first")))
    gone = met.groupBy("page").agg(F.sort_array(F.collect_set("place")).alias("__gone"))
    gone = stored(spark, gone, "places")
    places = gone.agg(F.coalesce(F.sum(F.size("__gone")), F.lit(0))).first()[0]
    names = [c for c in docs.columns if c != "dropped_lines"]
    text = F.col(f"`{text_col}`")
    key = F.xxhash64(*(F.col(f"`{c}`") for c in (id_col, site_col, text_col)))
    joined = docs.withColumn("__page", key).join(sized(gone.withColumnRenamed("page", "__page"), places), "__page", "left")
    changed = F.col("__gone").isNotNull()
    kept = F.array_join(_without(F.split(text, "\n"), F.col("__gone")), "\n")
    return joined.select(
        *(F.when(changed, kept).otherwise(text).alias(c) if c == text_col else F.col(f"`{c}`") for c in names),
        F.when(changed, F.size("__gone")).otherwise(0).alias("dropped_lines"),
    )
