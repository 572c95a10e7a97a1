"""Parsing raw till export lines (CSV text) into typed till lines.

Each row of the feed is one text line of an export file. Line 1 of a file is its
header and is skipped whatever it holds (it may carry a byte-order mark or another
separator); after one trailing carriage return is removed, empty lines are skipped.
Every other line is split on commas outside double quotes and validated field by
field; a line that fails goes to quarantine with the first failing reason.

Everything is built from Spark SQL string functions, so parsing runs inside
whole-stage code generation with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources import sinks, storage
from ledgerlake.sources.landing import table_path

FIELDS = [
    "transaction_id",
    "store_id",
    "product_id",
    "transaction_datetime",
    "quantity",
    "discount_percent",
    "payment_method",
]
PARSED_COLUMNS = ["file_name", "line_no", *FIELDS]
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]
DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# \z is the very end of a text; $ would also match before a line end there.
INTEGER = r"^[+-]?[0-9]+\z"
DECIMAL_WITH_POINT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Column, what its faulty values look like, and how they are written rightly.
MENDABLE = [
    ("store_id", r"^S([0-9]+)\z", "$1"),
    ("transaction_datetime", r"^([0-9]{2})\.([0-9]{2})\.([0-9]{4}) ([0-9]{2}:[0-9]{2})\z", "$3-$2-$1 $4:00"),
    ("transaction_datetime", r"^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})\.[0-9]+\z", "$1"),
    ("discount_percent", r"^([+-]?[0-9]*),([0-9]*)\z", "$1.$2"),
]


def split_fields(line: Column) -> Column:
    """The fields of a line: split at commas with an even number of double quotes after them.

    The line is cut at its quotes, and only every other part, counted from the end, lies
    outside quoted fields. A line feed marks the cuts, as no line can hold one.
    """
    parts = F.split(line, '"', -1)
    outside = F.transform(
        parts, lambda part, i: F.when((F.size(parts) - i) % 2 == 1, F.translate(part, ",", "\n")).otherwise(part)
    )
    return F.split(F.array_join(outside, '"'), "\n", -1)


def _unquote(field: Column) -> Column:
    """A field without its surrounding quotes, doubled quotes made single."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def _empty_to_null(c: Column) -> Column:
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def _fields(line: Column) -> tuple[Column, dict[str, Column]]:
    """How many fields a line has, and the first seven by name; empty ones are null."""
    fields = split_fields(F.regexp_replace(line, r"\r\z", ""))
    return F.size(fields), {
        name: _empty_to_null(_unquote(F.try_element_at(fields, F.lit(i + 1)))) for i, name in enumerate(FIELDS)
    }


def classify(feed: DataFrame) -> DataFrame:
    """Every non-skipped feed line with its parsed fields and a null ``reason``
    when it parses, or the first failing reason when it does not."""
    kept = feed.where((F.col("line_no") != 1) & (F.regexp_replace("line", r"\r\z", "") != ""))
    return kept.select("file_name", "line_no", "line", *_typed(*_fields(F.col("line"))))


def _typed(num_fields: Column, s: dict[str, Column]) -> list[Column]:
    """The first failing reason of a line, if any, and its fields as typed values."""

    def integer_ok(c: Column, required: bool) -> Column:
        ok = c.rlike(INTEGER) & c.try_cast("bigint").isNotNull()
        return ok if required else (c.isNull() | ok)

    checks = [
        ("field_count", num_fields == len(FIELDS)),
        ("transaction_id", F.coalesce(integer_ok(s["transaction_id"], True), F.lit(False))),
        ("store_id", integer_ok(s["store_id"], False)),
        ("product_id", integer_ok(s["product_id"], False)),
        (
            "transaction_datetime",
            F.coalesce(
                s["transaction_datetime"].rlike(DATETIME)
                & F.try_to_timestamp(s["transaction_datetime"], F.lit(DATETIME_FORMAT)).isNotNull(),
                F.lit(False),
            ),
        ),
        ("quantity", integer_ok(s["quantity"], False)),
        ("discount_percent", s["discount_percent"].isNull() | s["discount_percent"].rlike(DECIMAL_WITH_POINT)),
    ]
    reason = None
    for name, ok in checks:
        bad = ~F.coalesce(ok, F.lit(False))
        reason = F.when(bad, F.lit(name)) if reason is None else reason.when(bad, F.lit(name))
    valid_ts = s["transaction_datetime"].rlike(DATETIME) & F.try_to_timestamp(
        s["transaction_datetime"], F.lit(DATETIME_FORMAT)
    ).isNotNull()
    return [
        reason.alias("reason"),
        s["transaction_id"].try_cast("bigint").alias("transaction_id"),
        s["store_id"].try_cast("bigint").alias("store_id"),
        s["product_id"].try_cast("bigint").alias("product_id"),
        F.when(
            F.coalesce(valid_ts, F.lit(False)), F.to_timestamp_ntz(s["transaction_datetime"], F.lit(DATETIME_FORMAT))
        ).alias("transaction_datetime"),
        s["quantity"].try_cast("bigint").alias("quantity"),
        s["discount_percent"].try_cast("double").alias("discount_percent"),
        s["payment_method"].alias("payment_method"),
    ]


def parsed_lines(classified: DataFrame) -> DataFrame:
    """Lines that parsed, as typed till lines keyed by (file_name, line_no)."""
    return classified.where(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Lines that did not parse, with the reason."""
    return classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def ingest_feed(feed: DataFrame, raw_dir: str, codec: str = sinks.DEFAULT_CODEC) -> DataFrame:
    """Write parsed lines and quarantined lines as two raw-zone tables and report
    (table_name, num_rows) for each."""
    classified = classify(feed).persist()  # parsed once for both tables
    try:
        parsed = sinks.write_parquet(parsed_lines(classified), table_path(raw_dir, "pos_feed_parsed"), codec, None)
        rejected = sinks.write_parquet(
            quarantined_lines(classified), table_path(raw_dir, "pos_feed_quarantine"), codec, None
        )
    finally:
        classified.unpersist()
    spark = feed.sparkSession
    return spark.createDataFrame(
        [("pos_feed_parsed", parsed.num_rows), ("pos_feed_quarantine", rejected.num_rows)],
        "table_name string, num_rows bigint",
    )


def mend(quarantined: DataFrame) -> DataFrame:
    """Quarantined lines read again after mending what has only one meaning.

    A store number loses a leading ``S``; a time as ``dd.MM.yyyy HH:mm`` is read as that
    minute; fractions of a second are cut off; a decimal comma in the discount becomes a
    point. ``repairs`` names the mended columns, and ``reason`` is null if the line is valid
    now, else what is still wrong with it.
    """
    num_fields, s = _fields(F.col("line"))
    mended = dict(s)
    for name, faulty, right in MENDABLE:
        mended[name] = F.regexp_replace(mended[name], faulty, right)
    names = [F.when(mended[name] != s[name], F.lit(name)) for name in FIELDS if mended[name] is not s[name]]
    return quarantined.select(
        "file_name", "line_no", "line", *_typed(num_fields, mended), F.concat_ws(",", *names).alias("repairs")
    )


def _append_new(rows: DataFrame, path: str) -> None:
    """Append those ``rows`` to the table at ``path`` whose line it does not have yet."""
    spark, key = rows.sparkSession, ["file_name", "line_no"]
    if storage.exists(spark, path):
        there = spark.read.parquet(path).select(key).join(rows.select(key), key, "left_semi")
        rows = rows.join(there, key, "left_anti").select(rows.columns)
    rows.write.mode("append").option("compression", sinks.DEFAULT_CODEC).parquet(path)


def repair_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Move quarantined lines that can be mended into the table of parsed lines.

    They are also listed, with their ``repairs``, in ``pos_feed_repaired``, which is
    returned. The others stay in quarantine. Each line leaves quarantine only when it is in
    both tables, and neither takes a line twice, so a run that stopped part way or is
    repeated does no harm.
    """
    quarantine, repaired = table_path(raw_dir, "pos_feed_quarantine"), table_path(raw_dir, "pos_feed_repaired")
    lines = mend(spark.read.parquet(quarantine))
    valid = lines.where("reason is null")
    _append_new(valid.select(*PARSED_COLUMNS, "repairs"), repaired)
    _append_new(valid.select(*PARSED_COLUMNS), table_path(raw_dir, "pos_feed_parsed"))
    sinks.write_parquet(quarantined_lines(lines), quarantine, level=None)
    return spark.read.parquet(repaired)
