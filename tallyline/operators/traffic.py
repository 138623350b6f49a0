"""The gateway traffic log: parsing by field position and per-subscriber totals.

A log line is TAB-separated with no header or quoting.  Fields are read by
position (:data:`TRAFFIC_LAYOUT`); numbers must be strict 64-bit integers.
Every operator keeps ``source_file`` and ``line_no`` so rejected lines can be
quarantined with their origin.

Scale notes: totals are algebraic (sum/min/max/count), so Spark's partial
aggregation collapses a hot subscriber inside each task before the shuffle;
the probe number that carries a tenth of the log costs one partial row per
task, not a tenth of the rows in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.lines import clean_line, fields, is_strict_long, trimmed_strict_long
from tallyline.functions.sums import checked_long, checked_sum, wide_sum
from tallyline.functions.timefmt import floor_div, utc_compact_time

# The fields of a traffic log line in order; the time and the counters are 64-bit integers, the rest is text.
TRAFFIC_LAYOUT = (
    "report_ms",
    "subscriber",
    "device",
    "cell",
    "host",
    "site_type",
    "up_packets",
    "down_packets",
    "up_payload",
    "down_payload",
    "status",
)
COUNTER_FIELDS = ("up_packets", "down_packets", "up_payload", "down_payload")
MIN_FIELDS = 10
# A task that holds the distinct lines of a partition keeps about this many in memory.
LINES_PER_PARTITION = 500_000
FIELD_INDEX = {name: i for i, name in enumerate(TRAFFIC_LAYOUT)}


def _parts(line_col: str = "line") -> Column:
    return fields(clean_line(line_col, bom=False))


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``parts``: the line (trailing CR removed) split on every TAB.

    The split is a generator's output, so the optimizer cannot copy it into
    each expression that reads a field.
    """
    return lines.select("*", F.inline(F.array(F.struct(_parts().alias("parts")))))


def _counters_strict(parts: Column) -> Column:
    # One lambda over the four counter fields keeps ``parts`` referenced once.
    first = FIELD_INDEX[COUNTER_FIELDS[0]] + 1
    return F.forall(F.slice(parts, first, len(COUNTER_FIELDS)), is_strict_long)


def counters_valid(parts: Column) -> Column:
    """At least ten fields and fields 6-9 strict 64-bit integers."""
    return F.coalesce((F.size(parts) >= MIN_FIELDS) & _counters_strict(parts), F.lit(False))


def report_ms(parts: Column) -> Column:
    """Field 0 trimmed of characters up to U+0020, as epoch milliseconds (NULL if not strict)."""
    return trimmed_strict_long(F.get(parts, 0))


def parse_traffic(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Typed traffic records ``(source_file, line_no, subscriber, up_packets, ...)``.

    Only lines with at least ten fields and strict counters are kept; extra
    fields are ignored.  ``strict=True`` instead fails the job on the first
    invalid line, naming its file and line number.
    """
    p = with_fields(lines)
    valid = counters_valid(F.col("parts"))
    if strict:
        origin = F.concat_ws(":", F.col("source_file"), F.col("line_no").cast("string"))
        p = p.withColumn("parts", F.when(valid, F.col("parts")).otherwise(F.raise_error(F.concat(F.lit("invalid traffic line at "), origin))))
    else:
        p = p.filter(valid)
    cols = [F.get("parts", FIELD_INDEX["subscriber"]).alias("subscriber")]
    cols += [F.get("parts", FIELD_INDEX[c]).try_cast("bigint").alias(c) for c in COUNTER_FIELDS]
    return p.select("source_file", "line_no", *cols)


def rejected_traffic(lines: DataFrame) -> DataFrame:
    """Lines the totals reject, with their origin: ``(source_file, line_no, line)``."""
    return with_fields(lines).filter(~counters_valid(F.col("parts"))).select("source_file", "line_no", "line")


def wide_totals(records: DataFrame, by: tuple[str, ...] = ("subscriber",)) -> DataFrame:
    """Counter sums per key as wide decimals, to be added up further before :func:`checked_totals`."""
    return records.groupBy(*by).agg(*[wide_sum(c).alias(c) for c in COUNTER_FIELDS])


def checked_totals(sums: DataFrame) -> DataFrame:
    """Wide sums as 64-bit totals; one outside the range raises."""
    return sums.withColumns({c: checked_long(F.col(c), c) for c in COUNTER_FIELDS})


def totals(records: DataFrame, by: tuple[str, ...] = ("subscriber",)) -> DataFrame:
    """Sum the four counters per key; a total outside 64 bits raises instead of wrapping."""
    return records.groupBy(*by).agg(*[checked_sum(c) for c in COUNTER_FIELDS])


def traffic_totals(lines: DataFrame) -> DataFrame:
    """``(subscriber, up_packets, down_packets, up_payload, down_payload)`` over valid lines."""
    return totals(parse_traffic(lines))


def traffic_totals_per_gateway(lines: DataFrame) -> DataFrame:
    """Totals kept apart by gateway (the part of ``source_file`` before the first slash)."""
    recs = parse_traffic(lines).withColumn("gateway", F.substring_index("source_file", "/", 1))
    return totals(recs, by=("gateway", "subscriber"))


HOUR_MS = 3_600_000


def counted_lines(lines: DataFrame) -> DataFrame:
    """``(*, parts)`` of lines with strict counters."""
    p = with_fields(lines)
    return p.filter(counters_valid(F.col("parts")))


def counter(name: str) -> Column:
    """A counter field of ``parts`` as a long."""
    return F.get("parts", FIELD_INDEX[name]).try_cast("bigint").alias(name)


def subscriber_field() -> Column:
    return F.get("parts", FIELD_INDEX["subscriber"]).alias("subscriber")


def gateway_of_file() -> Column:
    """The part of ``source_file`` before its first slash."""
    return F.substring_index("source_file", "/", 1).alias("gateway")


def timed_counters(lines: DataFrame, *keys: Column) -> DataFrame:
    """``(keys, report_ms, counters)`` of lines with strict counters and a strict time."""
    ms = report_ms(F.col("parts")).alias("report_ms")
    return counted_lines(lines).select(*keys, ms, *map(counter, COUNTER_FIELDS)).filter("report_ms IS NOT NULL")


def subscriber_hourly_totals(lines: DataFrame) -> DataFrame:
    """Totals per subscriber and UTC hour of report; a late line counts in the hour it reports."""
    recs = timed_counters(lines, subscriber_field())
    return totals(recs.withColumn("epoch_hour", floor_div(F.col("report_ms"), HOUR_MS)), by=("subscriber", "epoch_hour"))


SESSION_GAP_MS = 1_800_000


def in_sessions(records: DataFrame, keys: tuple[str, ...], gap_ms: int, counters: tuple[str, ...] = ()) -> DataFrame:
    """``(keys, start_ms, end_ms, records, counters)``: records cut where a key is silent for more than ``gap_ms``.

    Two reports in the same ``gap_ms``-wide slot of the clock always share a
    session, so reports are first summed per slot in every task.  The window
    then sees at most one row per key and slot, however busy a key is.
    """
    slots = records.groupBy(*keys, floor_div(F.col("report_ms"), gap_ms).alias("slot")).agg(
        F.min("report_ms").alias("start_ms"),
        F.max("report_ms").alias("end_ms"),
        F.count(F.lit(1)).alias("records"),
        *[wide_sum(c).alias(c) for c in counters],
    )
    in_time = Window.partitionBy(*keys).orderBy("slot")
    # Decimals: the distance of two 64-bit times may need one bit more.
    silence = F.col("start_ms").cast("decimal(20,0)") - F.lag("end_ms").over(in_time).cast("decimal(20,0)")
    starts = slots.withColumn("is_start", F.when(silence > gap_ms, 1).otherwise(0))
    numbered = starts.withColumn("session", F.sum("is_start").over(in_time))
    return numbered.groupBy(*keys, "session").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), F.sum("records").alias("records"), *map(checked_sum, counters)
    ).drop("session")


def subscriber_sessions(lines: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Each subscriber's traffic cut where it is silent: ``(subscriber, start_ms, end_ms, records, up_payload, down_payload)``."""
    return in_sessions(timed_counters(lines, subscriber_field()), ("subscriber",), gap_ms, ("up_payload", "down_payload"))


CAPACITY_SLOT_MS = 300_000
SLOTS_PER_DAY = 288


def gateway_p95_traffic(lines: DataFrame) -> DataFrame:
    """``(gateway, day, total_bytes, peak_bytes, p95_bytes)`` over a day's five-minute slots.

    The 95th percentile leaves out the busiest 14 of 288 slots; slots without
    traffic count as 0.  A gateway's day is an array of at most 288 sums.
    """
    recs = timed_counters(lines, gateway_of_file())
    moved = recs.withColumn("bytes", F.col("up_payload").cast("decimal(20,0)") + F.col("down_payload").cast("decimal(20,0)"))
    slots = moved.groupBy("gateway", floor_div(F.col("report_ms"), CAPACITY_SLOT_MS).alias("slot")).agg(checked_sum("bytes"))
    days = slots.groupBy("gateway", floor_div(F.col("slot"), SLOTS_PER_DAY).alias("day")).agg(
        checked_sum("bytes", "total_bytes"), F.collect_list("bytes").alias("busy")
    )
    silent = F.array_repeat(F.lit(0).cast("bigint"), F.lit(SLOTS_PER_DAY) - F.size("busy"))
    ranked = days.withColumn("ranked", F.sort_array(F.concat("busy", silent), asc=False))
    rank = SLOTS_PER_DAY * 5 // 100
    return ranked.select("gateway", "day", "total_bytes", F.get("ranked", 0).alias("peak_bytes"), F.get("ranked", rank).alias("p95_bytes"))


def host_traffic_totals(lines: DataFrame) -> DataFrame:
    """``(host, up_payload, down_payload)``; hosts that differ only in case are one."""
    recs = counted_lines(lines).select(F.lower(F.get("parts", FIELD_INDEX["host"])).alias("host"), counter("up_payload"), counter("down_payload"))
    return recs.groupBy("host").agg(checked_sum("up_payload"), checked_sum("down_payload"))


def status_counts(lines: DataFrame) -> DataFrame:
    """``(status, site_type, n)`` over lines that carry a status; an empty field is a value."""
    p = with_fields(lines).filter(F.size("parts") > FIELD_INDEX["status"])
    return p.groupBy(F.get("parts", FIELD_INDEX["status"]).alias("status"), F.get("parts", FIELD_INDEX["site_type"]).alias("site_type")).agg(
        F.count(F.lit(1)).alias("n")
    )


def traffic_totals_deduplicated(lines: DataFrame) -> DataFrame:
    """Totals over distinct ``(source_file, line_no, line)`` rows.

    Lines are parsed first and only valid ones are de-duplicated, keyed by
    file, line number and a 64-bit hash of the line: the shuffle carries the
    parsed numbers instead of whole log lines.  Rows with equal file and line
    number are copies of one delivered line, so the hash only guards that.
    """
    p = with_fields(lines).filter(counters_valid(F.col("parts")))
    cols = [F.get("parts", FIELD_INDEX["subscriber"]).alias("subscriber")]
    cols += [F.get("parts", FIELD_INDEX[c]).try_cast("bigint").alias(c) for c in COUNTER_FIELDS]
    recs = p.select("source_file", "line_no", F.xxhash64("line").alias("line_hash"), *cols)
    # Equal lines have equal fields; with every column in the key the aggregate needs no sort.
    return totals(recs.distinct())


def formatted_total_line(totals_df: DataFrame) -> DataFrame:
    """``(subscriber, line)``: subscriber and the four totals joined by TAB, plain decimals."""
    line = F.concat_ws("\t", F.col("subscriber"), *[F.col(c).cast("string") for c in COUNTER_FIELDS])
    return totals_df.select("subscriber", line.alias("line"))


def mobile_bucket(subscriber: Column | str = "subscriber", length: int = 11) -> Column:
    """Routing rule: 0 for keys of exactly ``length`` characters (code points), else 1."""
    s = F.col(subscriber) if isinstance(subscriber, str) else subscriber
    return F.when(F.char_length(s) == length, F.lit(0)).otherwise(F.lit(1)).cast("int")


QUALITY_REASONS = ("blank", "short", "bad_number", "bad_time", "ok")


def quality_reason(lines: DataFrame) -> Column:
    """The first failing check of a line: blank, short, bad_number, bad_time, or ok."""
    text = clean_line("line", bom=False)
    parts = fields(text)
    numbers_ok = _counters_strict(parts)
    time_ok = report_ms(parts).isNotNull()
    return (
        F.when(text == "", F.lit("blank"))
        .when(F.size(parts) < MIN_FIELDS, F.lit("short"))
        .when(~numbers_ok, F.lit("bad_number"))
        .when(~time_ok, F.lit("bad_time"))
        .otherwise(F.lit("ok"))
    )


def quality_counts(lines: DataFrame) -> DataFrame:
    """``(reason, n)``: one row per reason that occurs; the counts sum to the line count."""
    return lines.groupBy(quality_reason(lines).alias("reason")).agg(F.count(F.lit(1)).alias("n"))


def timed_records(lines: DataFrame) -> DataFrame:
    """Lines with at least two fields and a strict field 0: ``(source_file, line_no, line, report_ms, subscriber, raw_time)``."""
    p = with_fields(lines).filter(F.size("parts") >= 2)
    ms = report_ms(F.col("parts"))
    return p.select("source_file", "line_no", "line", "parts", ms.alias("report_ms")).filter(
        F.col("report_ms").isNotNull()
    ).select(
        "source_file",
        "line_no",
        "line",
        "report_ms",
        F.get("parts", 1).alias("subscriber"),
        F.get("parts", 0).alias("raw_time"),
    )


def time_valid(line_col: str = "line") -> Column:
    """At least two fields and a strict field 0."""
    parts = _parts(line_col)
    return F.coalesce((F.size(parts) >= 2) & report_ms(parts).isNotNull(), F.lit(False))


def rejected_time(lines: DataFrame) -> DataFrame:
    """Lines without two fields and a strict field 0: ``(source_file, line_no, line)``."""
    return lines.filter(~time_valid()).select("source_file", "line_no", "line")


def subscriber_first_last_seen(lines: DataFrame) -> DataFrame:
    """``(subscriber, first_ms, last_ms, records)`` over lines with a valid time."""
    return timed_records(lines).groupBy("subscriber").agg(
        F.min("report_ms").alias("first_ms"),
        F.max("report_ms").alias("last_ms"),
        F.count(F.lit(1)).alias("records"),
    )


def row_key(subscriber: Column | str, epoch_ms: Column | str) -> Column:
    """``subscriber:yyyyMMddHHmmss`` with the instant formatted in UTC."""
    s = F.col(subscriber) if isinstance(subscriber, str) else subscriber
    return F.concat(s, F.lit(":"), utc_compact_time(epoch_ms))


def derive_row_keys(lines: DataFrame) -> DataFrame:
    """``(source_file, line_no, row_key)`` per line with a valid time; repeats kept."""
    t = timed_records(lines)
    return t.select("source_file", "line_no", row_key("subscriber", "report_ms").alias("row_key"))


def row_key_collisions(lines: DataFrame) -> DataFrame:
    """Row keys reached by at least two distinct log lines: ``(row_key, lines, first_ms, last_ms)``.

    Exact repeats of a ``(source_file, line_no, line)`` row count once; lines
    travel as 64-bit hashes, which only guard the file and line number.  Both
    aggregates are keyed by ``row_key`` first, so one hash exchange serves the
    de-duplication and the count; a key holds at most one second of one
    subscriber, so no key grows with the log.  A longer log makes more
    partitions, not larger ones, so the memory of a task stays the same.
    """
    partitions = max(lines.sparkSession.sparkContext.defaultParallelism, math.ceil(lines.count() / LINES_PER_PARTITION))
    t = timed_records(lines).select(
        row_key("subscriber", "report_ms").alias("row_key"), "source_file", "line_no", F.xxhash64("line").alias("line_hash"), "report_ms"
    )
    distinct_lines = t.repartition(partitions, "row_key").distinct()
    grouped = distinct_lines.groupBy("row_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("report_ms").alias("first_ms"),
        F.max("report_ms").alias("last_ms"),
    )
    return grouped.filter(F.col("lines") >= 2)


def file_hour(source_file: Column | str = "source_file") -> Column:
    """The ``YYYYMMDDHH`` stamp of a log file name, as text."""
    s = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.regexp_extract(F.substring_index(s, "/", -1), r"([0-9]{10})", 1)


def approx_distinct_subscribers(lines: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """``(hour, subscribers)``: HLL estimates per file hour plus one overall row (hour NULL).

    One sketch per hour is built in a single pass; the overall row unions the
    hour sketches instead of scanning again.  ``lg_config_k=14`` keeps the
    relative standard error near 0.8%.  Values are prefixed before sketching
    because the sketch ignores empty strings, and an empty subscriber counts.
    """
    p = with_fields(lines).filter(F.size("parts") >= 2)
    keyed = p.select(file_hour().alias("hour"), F.concat(F.lit("s"), F.get("parts", 1)).alias("v"))
    sketches = keyed.groupBy("hour").agg(F.hll_sketch_agg("v", lg_config_k).alias("sk"))
    per_hour = sketches.select("hour", F.hll_sketch_estimate("sk").alias("subscribers"))
    overall = sketches.agg(F.hll_union_agg("sk").alias("sk")).select(
        F.lit(None).cast("string").alias("hour"), F.hll_sketch_estimate("sk").alias("subscribers")
    )
    return per_hour.unionByName(overall)
