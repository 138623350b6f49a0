"""How subscribers use the network: allowances, open sessions, returning subscribers, hosts.

All reports read the traffic log.  Repeats of one value are merged in every
task first, so what a busy subscriber, gateway or host sends through a shuffle
is bounded by the clock (milliseconds of a minute or an hour), not by its lines.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.sums import checked_long, checked_sum, wide_sum
from tallyline.functions.timefmt import floor_div
from tallyline.operators.traffic import (
    COUNTER_FIELDS,
    FIELD_INDEX,
    HOUR_MS,
    SESSION_GAP_MS,
    counted_lines,
    counter,
    gateway_of_file,
    in_sessions,
    report_ms,
    subscriber_field,
    timed_counters,
    timed_records,
    wide_totals,
    with_fields,
)
from tallyline.session import checkpoint

DAY_MS = 86_400_000
MINUTE_MS = 60_000


def daily_allowance_exceeded(lines: DataFrame, allowance: int = 1_000_000) -> DataFrame:
    """``(subscriber, day, exceeded_ms, total_bytes)``: when a day's running total first passed ``allowance``.

    A file slice delivered twice counts once.  Running totals are taken in two
    steps, over the minutes of a day and over the milliseconds of a minute, so
    no window holds more rows than a day has minutes or a minute milliseconds.
    Minutes that cannot pass the allowance are left out of the second step.
    """
    recs = counted_lines(lines).select(
        "source_file",
        "line_no",
        F.xxhash64("line").alias("line_hash"),
        subscriber_field(),
        report_ms(F.col("parts")).alias("report_ms"),
        *map(counter, COUNTER_FIELDS),
    )
    recs = recs.filter("report_ms IS NOT NULL").distinct()
    moved = recs.withColumn("bytes", F.col("up_payload").cast("decimal(20,0)") + F.col("down_payload").cast("decimal(20,0)"))
    moments = moved.groupBy("subscriber", floor_div(F.col("report_ms"), MINUTE_MS).alias("minute"), "report_ms").agg(wide_sum("bytes").alias("bytes"))
    moments = checkpoint(moments)
    minutes = moments.groupBy("subscriber", "minute").agg(
        F.sum("bytes").alias("bytes"), F.sum(F.greatest("bytes", F.lit(0))).alias("most")
    ).withColumn("day", floor_div(F.col("minute"), DAY_MS // MINUTE_MS))
    whole_day = Window.partitionBy("subscriber", "day")
    earlier = whole_day.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.select(
        "subscriber",
        "day",
        "minute",
        "most",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("before"),
        checked_long(F.sum("bytes").over(whole_day), "bytes").alias("total_bytes"),
    )
    near = minutes.filter(F.col("before") + F.col("most") > allowance).drop("most")
    so_far = F.sum("bytes").over(Window.partitionBy("subscriber", "minute").orderBy("report_ms"))
    passed = moments.join(near, ["subscriber", "minute"]).withColumn("so_far", F.col("before") + so_far).filter(F.col("so_far") > allowance)
    return passed.groupBy("subscriber", "day").agg(F.min("report_ms").alias("exceeded_ms"), F.first("total_bytes").alias("total_bytes"))


def gateway_peak_sessions(lines: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """``(gateway, epoch_hour, peak_sessions)``: the most sessions open at one millisecond of each hour.

    A session is cut into its hours.  Reports are at most ``gap_ms`` apart, so
    it has no more hours than its reports span.  Every hour adds up its own
    openings and closings, merged by millisecond before the window sees them.
    """
    sessions = in_sessions(timed_counters(lines, gateway_of_file(), subscriber_field()), ("gateway", "subscriber"), gap_ms)
    hour = {end: floor_div(F.col(end), HOUR_MS) for end in ("start_ms", "end_ms")}
    inside = {end: F.pmod(end, F.lit(HOUR_MS)) for end in ("start_ms", "end_ms")}
    hours = sessions.select(
        "gateway",
        F.explode(F.sequence(hour["start_ms"], hour["end_ms"])).alias("epoch_hour"),
        *[hour[end].alias(f"hour_{end}") for end in hour],
        *[inside[end].alias(f"in_{end}") for end in inside],
    )
    opened = F.when(F.col("epoch_hour") == F.col("hour_start_ms"), F.col("in_start_ms")).otherwise(0)
    closed = F.when(F.col("epoch_hour") == F.col("hour_end_ms"), F.col("in_end_ms") + 1).otherwise(HOUR_MS)
    events = hours.select(
        "gateway",
        "epoch_hour",
        F.inline(F.array(F.struct(opened.alias("at"), F.lit(1).alias("change")), F.struct(closed.alias("at"), F.lit(-1).alias("change")))),
    )
    changes = events.groupBy("gateway", "epoch_hour", "at").agg(F.sum("change").alias("change"))
    running = F.sum("change").over(Window.partitionBy("gateway", "epoch_hour").orderBy("at"))
    return changes.withColumn("open", running).groupBy("gateway", "epoch_hour").agg(F.max("open").alias("peak_sessions"))


def traffic_rollup(lines: DataFrame) -> DataFrame:
    """``(level, gateway, epoch_hour, site_type, up_packets, ..., down_payload)``: totals with subtotals.

    Level 0 holds each site type of an hour and gateway, 1 whole hours, 2
    whole gateways and 3 everything; columns added up over are NULL.  Lines
    are merged first, so only their totals are copied to the levels above.
    """
    site_type = F.get("parts", FIELD_INDEX["site_type"]).alias("site_type")
    recs = timed_counters(lines, gateway_of_file(), site_type).withColumn("epoch_hour", floor_div(F.col("report_ms"), HOUR_MS))
    by = ("gateway", "epoch_hour", "site_type")
    level = F.bit_count(F.grouping_id()).alias("level")
    return wide_totals(recs, by).rollup(*by).agg(level, *map(checked_sum, COUNTER_FIELDS)).select("level", *by, *COUNTER_FIELDS)


def subscriber_retention(lines: DataFrame) -> DataFrame:
    """``(first_day, days_later, subscribers)``: who comes back how long after the first day seen."""
    days = timed_records(lines).select("subscriber", floor_div(F.col("report_ms"), DAY_MS).alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("subscriber")).alias("first_day")
    seen = days.select(first, "day").select("first_day", (F.col("day") - F.col("first_day")).alias("days_later"))
    return seen.groupBy("first_day", "days_later").agg(F.count(F.lit(1)).alias("subscribers"))


# Items a quantile sketch keeps: about 0.5 % error of rank, well inside the 1 % that the report promises.
QUANTILE_SKETCH_SIZE = 1000


def host_payload_sketches(lines: DataFrame, size: int = QUANTILE_SKETCH_SIZE) -> DataFrame:
    """``(host, n, sketch)``: a mergeable sketch of the payloads per line of each host, whatever its case."""
    host = F.lower(F.get("parts", FIELD_INDEX["host"])).alias("host")
    payload = F.col("up_payload").cast("decimal(20,0)") + F.col("down_payload").cast("decimal(20,0)")
    recs = counted_lines(lines).select(host, counter("up_payload"), counter("down_payload"))
    recs = recs.select("host", checked_long(payload, "payload").alias("payload"))
    return recs.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_bigint("payload", size).alias("sketch"))


def host_payload_quantiles(lines: DataFrame) -> DataFrame:
    """``(host, n, p50, p95)``: median and 95th percentile of payload per line, each within 1 % of rank."""
    at = lambda rank: F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank))
    return host_payload_sketches(lines).select("host", "n", at(0.5).alias("p50"), at(0.95).alias("p95"))


def frequent_host_sets(lines: DataFrame, least: int = 10, percent: int = 1) -> DataFrame:
    """``(hosts, baskets)``: sets of two or more hosts visited together by a subscriber on one day.

    A set is listed if at least ``least`` baskets and ``percent`` % of all hold
    it.  The first pass counts single hosts; the second looks for sets among
    those that are frequent alone, which bounds every basket.
    """
    p = with_fields(lines).filter(F.size("parts") > FIELD_INDEX["host"])
    host = F.lower(F.get("parts", FIELD_INDEX["host"])).alias("host")
    visits = p.select(subscriber_field(), floor_div(report_ms(F.col("parts")), DAY_MS).alias("day"), host)
    visits = checkpoint(visits.filter("day IS NOT NULL AND host != ''").distinct())
    baskets = visits.select("subscriber", "day").distinct().count()
    needed = max(least, -(-baskets * percent // 100))
    common = visits.groupBy("host").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= needed).select("host")
    shared = visits.join(common, "host").groupBy("subscriber", "day").agg(F.collect_set("host").alias("hosts")).filter(F.size("hosts") > 1)
    shared = checkpoint(shared.select("hosts"))
    # The share is taken of the baskets left; half a basket less keeps rounding from asking for one more.
    share = min(1.0, (needed - 0.5) / max(1, shared.count()))
    found = FPGrowth(itemsCol="hosts", minSupport=share).fit(shared).freqItemsets
    sets = found.filter((F.size("items") > 1) & (F.col("freq") >= needed))
    return sets.select(F.sort_array("items").alias("hosts"), F.col("freq").alias("baskets"))
