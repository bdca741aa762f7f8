"""Structuring exported log files into transaction records.

Every physical line gets exactly one outcome: ``header`` (the leading lines of its file), ``junk``
(blank or a junk marker), ``empty_record`` (parsed, but with no time, user or type), or a parse mode
``strict``, ``fallback`` or ``partial``. Parsed records and quarantined lines are two filters of the
same projection, so together they hold every line exactly once. The work is a narrow projection:
lines are never shuffled, and the result does not depend on how lines are split among tasks.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import logparse as L

HEADER_TEXT = "raw_log"
PARSED_FIELDS = ["timestamp", "user_id", "txn_type", "txn_amount", "location", "device"]
OUTCOMES = ["header", "junk", "empty_record", "strict", "fallback", "partial"]


def read_raw_logs(log_lines: DataFrame, skip_lines: int = 2) -> DataFrame:
    """Physical lines after the first ``skip_lines`` of every file, unchanged."""
    return log_lines.where(F.col("line_no") > F.lit(skip_lines)).select("line_id", "log_file", "line_no", "raw_log")


def drop_junk_lines(lines: DataFrame) -> DataFrame:
    """Trimmed text of every line that is neither blank nor a junk marker."""
    line = L.trim_ws(F.col("raw_log"))
    return lines.select("line_id", line.alias("line")).where(~L.is_junk(F.col("line")))


def parse_lines(df: DataFrame, active: F.Column | None = None) -> DataFrame:
    """Add the parse of column ``line`` to ``df``.

    Added columns: ``is_strict``, ``ts_text`` (the timestamp text tried), ``parse_mode`` and the six
    fields; ``is_partial`` marks free-form lines without a place. Lines where ``active`` is false are
    left unparsed (null fields). The parse runs as a few stacked projections so that each regular
    expression is evaluated once per line; free-form patterns run only on lines that are not strict.
    """
    act = F.lit(True) if active is None else active
    d = df.withColumn("__act", act).withColumn("__parts", F.when(F.col("__act"), L.strict_parts(F.col("line"))))
    s = L.strict_fields(F.col("__parts"))
    d = d.withColumn("is_strict", F.col("__act") & F.coalesce(s["is_strict"], F.lit(False)))
    free = F.col("__act") & ~F.col("is_strict")
    line = F.col("line")
    d = d.select(
        *df.columns,
        "is_strict",
        F.when(F.col("is_strict"), s["ts_text"]).when(free, L.date_text(line)).alias("ts_text"),
        F.when(F.col("is_strict"), s["user_id"]).when(free, L.extract_user(line)).alias("user_id"),
        F.when(F.col("is_strict"), s["txn_type"]).when(free, L.extract_txn_type(line)).alias("txn_type"),
        F.when(F.col("is_strict"), s["txn_amount"]).when(free, L.extract_amount(line)).alias("txn_amount"),
        F.when(F.col("is_strict"), F.struct(s["location"].alias("location"), s["device"].alias("device"))).alias(
            "__sld"
        ),
        F.when(free, L.place_tail(line)).alias("__tail"),
        free.alias("__free"),
    )
    d = d.withColumn("__loc", F.when(F.col("__free"), L.location_from_tail(F.col("__tail"))))
    d = d.withColumn("__rest", F.when(F.col("__free") & F.col("__loc").isNotNull(), L.device_text(F.col("__loc.after"))))
    d = d.withColumn("timestamp", L.normalize_timestamp(F.col("ts_text")))
    is_partial = F.col("__free") & F.col("__loc").isNull()
    return d.select(
        *df.columns,
        "is_strict",
        "ts_text",
        F.when(F.col("is_strict"), "strict").when(is_partial, "partial").when(F.col("__free"), "fallback").alias(
            "parse_mode"
        ),
        "timestamp",
        "user_id",
        "txn_type",
        "txn_amount",
        F.when(F.col("is_strict"), F.col("__sld.location"))
        .when(F.col("__free"), L.location_value(F.col("__loc")))
        .alias("location"),
        F.when(F.col("is_strict"), F.col("__sld.device"))
        .when(F.col("__free"), L.device_value(F.col("__rest")))
        .alias("device"),
        is_partial.alias("is_partial"),
    )


def spread_for_parsing(df: DataFrame) -> DataFrame:
    """Parsing is CPU-bound: when a table is read in fewer splits than the cluster has cores, spread
    it round-robin. Large inputs already have enough splits and are not shuffled. Give it the table as read, since
    counting the partitions of a shuffled one runs the shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def classify_lines(log_lines: DataFrame, skip_lines: int = 2) -> DataFrame:
    """All lines with ``line`` (trimmed), ``outcome`` and the parsed fields (null unless parsed)."""
    d = log_lines.select(
        "line_id", "log_file", "line_no", "raw_log", L.trim_ws(F.col("raw_log")).alias("line")
    )
    header = F.col("line_no") <= F.lit(skip_lines)
    junk = L.is_junk(F.col("line"))
    d = d.withColumn("__header", header).withColumn("__junk", junk)
    d = parse_lines(d, ~F.col("__header") & ~F.col("__junk"))
    empty = L.is_empty_record(F.col("timestamp"), F.col("user_id"), F.col("txn_type"))
    # ``kind`` needs no place match, so filters on it stay cheap when pushed below the projections.
    kind = F.when(F.col("__header"), "header").when(F.col("__junk"), "junk").when(empty, "empty_record").otherwise(
        "record"
    )
    outcome = F.when(F.col("kind") == "record", F.col("parse_mode")).otherwise(F.col("kind"))
    return d.withColumn("kind", kind).select(
        "line_id", "log_file", "line_no", "raw_log", "line", "kind", outcome.alias("outcome"), *PARSED_FIELDS
    )


def parsed_records(classified: DataFrame) -> DataFrame:
    """Lines that became records, keyed by ``row_id`` (the line id)."""
    return classified.where(F.col("kind") == "record").select(
        F.col("line_id").alias("row_id"),
        "log_file",
        "line_no",
        F.col("outcome").alias("parse_mode"),
        *PARSED_FIELDS,
    )


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Lines that did not become records, with the reason."""
    return classified.where(F.col("kind") != "record").select(
        "line_id", "log_file", "line_no", "raw_log", F.col("kind").alias("reason")
    )


def quality_report(classified: DataFrame) -> DataFrame:
    """Per file: lines by outcome. The six counts add up to the file's line count."""
    names = {"header": "n_header", "junk": "n_junk", "empty_record": "n_empty", "strict": "n_strict",
             "fallback": "n_fallback", "partial": "n_partial"}
    return classified.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        *[F.count_if(F.col("outcome") == o).alias(names[o]) for o in OUTCOMES],
    )


def files_without_header(log_lines: DataFrame) -> DataFrame:
    """Files whose first line is not the ``raw_log`` header."""
    first = log_lines.where(F.col("line_no") == 1).select("log_file", L.trim_ws(F.col("raw_log")).alias("h"))
    files = log_lines.select("log_file").distinct()
    return files.join(first, "log_file", "left").where(
        F.col("h").isNull() | (F.col("h") != HEADER_TEXT)
    ).select("log_file")


def line_shape(line: F.Column) -> F.Column:
    """``line`` with each run of letters as ``a``, each run of digits as ``9`` and each run of one other character as that character."""
    letters = F.regexp_replace(line, r"\p{L}++", "a")
    return F.regexp_replace(F.regexp_replace(letters, "[0-9]++", "9"), r"(?s)([^a9])\1++", "$1")


def incomplete_shapes(classified: DataFrame) -> DataFrame:
    """The shapes of lines that lack a field or gave no record: how many there are, and what they lack.

    Shapes are counted within each task first, so the frequent ones don't travel line by line.
    """
    dropped = F.col("kind") == "empty_record"
    absent = lambda c: F.col(c).isNull() | F.col(c).cast("string").isin("", L.MISSING)
    names = dict(zip(["n_no_time", "n_no_user", "n_no_type", "n_no_amount", "n_no_location", "n_no_device"], PARSED_FIELDS))
    lines = classified.select(
        "line_id", "line", F.col("kind").isin("record", "empty_record").alias("read"), dropped.alias("n_dropped"), *[(dropped | absent(c)).alias(n) for n, c in names.items()]
    )
    # A filter here would be moved below the parse and repeat it for each field, so other lines form a group that is dropped.
    incomplete = F.col("read") & reduce(or_, map(F.col, names))
    shapes = lines.groupBy(F.when(incomplete, line_shape(F.col("line"))).alias("shape")).agg(
        F.count_if(incomplete).alias("n_lines"), *[F.count_if(n).alias(n) for n in ("n_dropped", *names)], F.min("line_id").alias("example_line_id")
    )
    return shapes.where("n_lines > 0")
