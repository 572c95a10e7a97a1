"""Finding personal data by its form, and further identifiers by their surroundings.

E-mail addresses, IP addresses, card and phone numbers have a form of their own. They are
the seeds of a bootstrap: the word in front of them is a pattern ("tel.", "reach me at"),
and what else follows that word is an instance of it. Patterns are scored by their
instances and instances by their patterns, in turns, on a graph that Spark aggregates over
all documents. What follows a word that is almost always followed by an identifier is then
taken for one too, even if it has none of the known forms, as long as it could be one of
that kind: "jane(at)example.org" after "email:", "030/5550199" after "tel:". Where such an
identifier stands elsewhere, the word before it is the next pattern.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import words
from ledgerlake.llm.frames import pick, sized, stored

KINDS = ("email", "ip", "card", "phone")
LIKE = "like_"  # before the kind of an identifier found by its surroundings

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does, so later digits needn't be tried.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")
# What may be an identifier without a known form: a token that is no plain word, with
# further groups of digits, or hexadecimal groups between colons.
_TOKEN = re.compile(
    r"(?<![\w@.()\[\]/+-])(?![A-Za-z/-]*+(?![0-9@_(\[]|\.[0-9A-Za-z]|:[0-9A-Fa-f:]|\+[0-9(]))"
    r"(?:[0-9A-Fa-f]{0,4}(?:::?[0-9A-Fa-f]{1,4}){2,}"
    r"|[+(\[]*[0-9A-Za-z][0-9A-Za-z@._()\[\]/-]*(?: [0-9(][0-9()/-]*)*)"
)
_LEAST_DIGITS = 5  # of a token that may be a card or phone number
_JOINED = re.compile(r"[0-9A-Za-z][@._(\[]+[0-9A-Za-z]")
_ABBREVIATED = re.compile(r"[A-Za-z]+[./-]+(?=[+(]*[0-9])")  # as in "tel.030/5550199"
# Where a word can end and what it announces begin, without a blank between them.
_INSIDE = re.compile(r"[\W_](?=[+(\[]*[0-9A-Za-z])|[^\W\d_](?=[0-9])|.(?=\+)")
_MOST_COUNTS = 200_000  # words counted at once in a task
_WORD_BEFORE = re.compile(r"(\S{1,40})[ \t]{0,3}\Z")

_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
_FOUND = pa.list_(
    pa.struct([(n, pa.string()) for n in ("pattern", "kind", "instance")] + [(n, pa.int32()) for n in ("start", "end")])
)


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        size = len(before) - len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if size else None
        if domain:
            yield at - size, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def known_forms(text: str) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of everything in ``text`` that has one of the known forms, by
    kind, then place. Matches of one kind don't overlap; a match that fails its check (parts
    up to 255; 13 to 19 digits and a right check digit; 9 to 15 digits) is passed over."""
    found = [("email", *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part) <= 3 and int(part) <= 255 for part in (p.lstrip("0") or "0" for p in m[0].split("."))):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _NO_DIGIT.sub("", m[0])) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_NO_DIGIT.sub("", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def _pattern_before(text: str, start: int) -> str | None:
    before = _WORD_BEFORE.search(text, max(0, start - 44), start)
    word = before[1].lower() if before else ""
    return word if any(c.isalpha() for c in word) else None


def _possible_kinds(token: str) -> list[str]:
    """The kinds of identifier that a token without a known form may be."""
    digits = len(_NO_DIGIT.sub("", token))
    kinds = ["card", "phone"] if digits >= _LEAST_DIGITS else []
    if digits and token.count(".") + token.count(":") >= 2 or "::" in token:
        kinds.append("ip")
    if _JOINED.search(token) and any(c.isalpha() for c in token):
        kinds.append("email")
    return kinds


def _candidates(text: str, known: list[tuple[str, int, int]]) -> Iterator[tuple[str, str, str, int, int]]:
    """``pattern, kind, instance, start, end`` of each token that may be an identifier, once
    for each kind that it may be, unless it overlaps one of the ``known`` forms."""
    spans = sorted((a, b) for _, a, b in known)
    begins, reach = [a for a, _ in spans], list(accumulate((b for _, b in spans), max))
    for token in _TOKEN.finditer(text):
        end = token.start() + len(token[0].rstrip("._-/(["))
        starts = [token.start()]
        if short := _ABBREVIATED.match(text, token.start(), end):
            starts.append(short.end())
        for start in starts:
            before = bisect_left(begins, end)
            if before and reach[before - 1] > start:
                continue
            kinds = _possible_kinds(text[start:end])
            if kinds and (p := _pattern_before(text, start)):
                yield from ((p, kind, text[start:end], start, end) for kind in kinds)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Known forms of each text, those of them that follow a pattern, and other candidates."""
    names = [field.name for field in _FOUND.value_type]
    for batch in batches:
        texts = batch.column(2)
        for start, stop in words.slices(texts):
            spans, seeds, others = [], [], []
            for text in texts.slice(start, stop - start).to_pylist():
                text = text or ""
                found = known_forms(text)
                spans.append([dict(zip(("kind", "start", "end"), x)) for x in found])
                seeds.append([dict(zip(names, (p, k, text[a:b], a, b))) for k, a, b in found if (p := _pattern_before(text, a))])
                others.append([dict(zip(names, x)) for x in _candidates(text, found)])
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(i).slice(start, stop - start) for i in (0, 1)),
                    pa.array(spans, _SPANS),
                    pa.array(seeds, _FOUND),
                    pa.array(others, _FOUND),
                ],
                names=["id", "key", "spans", "seeds", "others"],
            )


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word, and each part of a word that may announce the rest, occurs."""

    def counted(counts: Counter) -> pa.RecordBatch:
        parts: Counter = Counter()
        for word, n in counts.items():
            parts[word[-40:]] += n
            for m in _INSIDE.finditer(word):
                parts[word[max(0, m.end() - 40) : m.end()]] += n
        return pa.RecordBatch.from_arrays(
            [pa.array(parts.keys(), pa.string()), pa.array(parts.values(), pa.int64())], names=["pattern", "n"]
        )

    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column(0):
            counts.update((text.as_py() or "").lower().split())
            if len(counts) > _MOST_COUNTS:
                yield counted(counts)
                counts = Counter()
    yield counted(counts)


def _followers(texts: DataFrame, found: DataFrame, patterns: DataFrame) -> DataFrame:
    """``pattern, instance, n`` of all that follows the patterns; the instance is empty where
    nothing follows that may be an identifier of the pattern's kind."""
    known = found.select(F.explode("seeds").alias("x")).select("x.pattern", "x.instance").join(patterns, "pattern", "left_semi")
    others = found.select(F.explode("others").alias("x")).select("x.pattern", "x.kind", "x.instance")
    others = others.join(patterns, ["pattern", "kind"], "left_semi").select("pattern", "instance")
    follow = known.union(others).groupBy("pattern", "instance").agg(F.count("instance").alias("n"))
    total = texts.select("text").mapInArrow(_word_counts, "pattern string, n long").join(patterns, "pattern", "left_semi")
    rest = total.union(follow.select("pattern", -F.col("n"))).groupBy("pattern").agg(F.sum("n").alias("n")).where("n > 0")
    return follow.union(rest.select("pattern", F.lit("").alias("instance"), "n"))


def score_patterns(
    spark: SparkSession, seeds: DataFrame, instances: DataFrame, rounds: int = 3, doubt: float = 1.0
) -> DataFrame:
    """Share of what follows each pattern that is an identifier, as far as the graph tells.

    ``seeds`` has ``instance, sure``, how far each counts at least; ``instances`` has ``pattern,
    instance, n`` for all that follows the patterns (an empty instance is no identifier). An
    instance counts as much as its best pattern; ``doubt`` is added to the total, so that
    patterns seen a few times score low. Returns ``pattern, score``.
    """
    sure = seeds.groupBy("instance").agg(F.max("sure").alias("sure"))
    graph = instances.join(sure, "instance", "left").withColumn("sure", F.coalesce("sure", F.lit(0.0)))
    graph = stored(spark, graph, "graph")
    belief = graph.withColumn("belief", F.col("sure"))
    for _ in range(rounds):
        scores = belief.groupBy("pattern").agg((F.sum(F.col("n") * F.col("belief")) / (F.sum("n") + doubt)).alias("score"))
        scores = stored(spark, scores, "scores")
        best = graph.where("instance != ''").join(scores, "pattern").groupBy("instance").agg(F.max("score").alias("best"))
        belief = graph.join(best, "instance", "left").withColumn(
            "belief", F.greatest("sure", F.coalesce("best", F.lit(0.0)))
        )
    return scores


def _patterns(seeds: DataFrame, least_seeds: int) -> DataFrame:
    """Patterns that ``least_seeds`` different identifiers follow, and the kind most of them are."""
    found = seeds.groupBy("pattern").agg(F.count("instance").alias("n"), F.mode("kind", deterministic=True).alias("kind"))
    return found.where(F.col("n") >= least_seeds).select("pattern", "kind")


def bootstrapped_patterns(
    spark: SparkSession, texts: DataFrame, found: DataFrame, least_seeds: int, least_score: float, rounds: int
) -> DataFrame | None:
    """``pattern, kind`` of the words that give identifiers away, or None if there are none.

    The first patterns are what known forms follow. What the good ones among them give away is
    looked up everywhere else: the words before it there are the next patterns. This goes on
    until a round adds no pattern, for ``rounds`` rounds at most. Only known forms are certain;
    what a pattern gives away counts as much as the pattern.
    """
    known = found.select(F.explode("seeds").alias("x")).select("x.pattern", "x.kind", "x.instance").distinct()
    known = stored(spark, known, "seeds")
    others = found.select(F.explode("others").alias("x")).select("x.pattern", "x.kind", "x.instance")
    certain = known.select("instance", F.lit(1.0).alias("sure"))
    seeds, sure, used, n_used = known, certain, None, 0
    for _ in range(rounds):
        patterns = stored(spark, _patterns(seeds, least_seeds), "patterns")
        if patterns.isEmpty():
            break
        scores = score_patterns(spark, sure, _followers(texts, found, sized(patterns)))
        good = stored(spark, patterns.join(scores.where(F.col("score") >= least_score), "pattern"), "used")
        n = good.count()
        if n <= n_used:
            break
        used, n_used = good.select("pattern", "kind"), n
        given_away = others.join(sized(good, n), ["pattern", "kind"]).groupBy("kind", "instance").agg(F.max("score").alias("sure"))
        given_away = stored(spark, given_away, "given-away")
        sure = certain.union(given_away.select("instance", "sure"))
        seeds = known.union(others.join(sized(given_away), ["kind", "instance"]).select("pattern", "kind", "instance")).distinct()
    return used


def find_personal_data(
    spark: SparkSession,
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    least_seeds: int = 5,
    least_score: float = 0.7,
    rounds: int = 4,
) -> DataFrame:
    """Personal data in whole texts.

    Returns one row per row of ``docs``: the id and ``spans``, an array of ``kind, start,
    end`` (characters, end exclusive): first what has a known form (``email``, ``ip``,
    ``card``, ``phone``), by kind and place, then what was found by its surroundings
    (``like_phone`` and so on). A pattern is used if it scores ``least_score`` or more and
    ``least_seeds`` different identifiers follow it, however many documents there are; see
    ``bootstrapped_patterns`` for ``rounds``.
    A null text is empty. Repeated rows are treated alike.
    """
    texts = pick(docs, id=id_col, text=text_col)
    keyed = texts.select("id", F.xxhash64("id", "text").alias("key"), "text")
    part = "array<struct<pattern:string,kind:string,instance:string,start:int,end:int>>"
    schema = f"id {texts.schema['id'].dataType.simpleString()}, key long, spans array<struct<kind:string,start:int,end:int>>"
    found = stored(spark, keyed.mapInArrow(_scan, f"{schema}, seeds {part}, others {part}"), "known")
    used = bootstrapped_patterns(spark, texts, found, least_seeds, least_score, rounds)
    if used is not None:
        # Tokens that end at the same place are one, read with or without its beginning.
        more = (
            found.select("key", F.explode("others").alias("x"))
            .select("key", "x.pattern", "x.kind", "x.start", "x.end")
            .join(sized(used), ["pattern", "kind"])
            .groupBy("key", "end")
            .agg(F.min(F.struct("start", "kind")).alias("x"))
            .groupBy("key")
            .agg(F.array_sort(F.collect_list(F.struct(F.concat(F.lit(LIKE), "x.kind").alias("kind"), "x.start", "end"))).alias("more"))
        )
        more = stored(spark, more, "more")
        found = found.join(sized(more), "key", "left").withColumn(
            "spans", F.when(F.col("more").isNull(), F.col("spans")).otherwise(F.concat("spans", "more"))
        )
    return found.select(F.col("id").alias(id_col), "spans")
