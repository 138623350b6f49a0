"""DuckDB statements of what the traffic-log queries return, used to check them.

Each statement reads the line table ``access_log`` as a view.
"""

# A log line without its trailing CR, split on every TAB (DuckDB lists are 1-based).
_PARTS = r"string_split(regexp_replace(line, '\r$', ''), chr(9))"


def _strict(x: str) -> str:
    return f"(regexp_full_match({x}, '[+-]?[0-9]+') AND try_cast({x} AS BIGINT) IS NOT NULL)"


_TRIM = r"regexp_replace({0}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_COUNTERS_OK = "(" + " AND ".join(_strict(f"p[{i}]") for i in (7, 8, 9, 10)) + ")"
_VALID = f"(len(p) >= 10 AND {_COUNTERS_OK})"
_TIME_OK = f"(len(p) >= 2 AND {_strict(_TRIM.format('p[1]'))})"

_VALID_RECORDS = f"""
parsed AS (SELECT source_file, line_no, line, {_PARTS} AS p FROM access_log),
valid AS (
  SELECT source_file, line_no, p[2] AS subscriber,
         TRY_CAST(p[7] AS BIGINT) AS up_packets, TRY_CAST(p[8] AS BIGINT) AS down_packets,
         TRY_CAST(p[9] AS BIGINT) AS up_payload, TRY_CAST(p[10] AS BIGINT) AS down_payload
  FROM parsed WHERE {_VALID})
"""

_SUMS = """CAST(sum(up_packets) AS BIGINT) AS up_packets, CAST(sum(down_packets) AS BIGINT) AS down_packets,
  CAST(sum(up_payload) AS BIGINT) AS up_payload, CAST(sum(down_payload) AS BIGINT) AS down_payload"""

SUBSCRIBER_TOTALS_SQL = f"""
WITH {_VALID_RECORDS}
SELECT subscriber, {_SUMS} FROM valid GROUP BY subscriber
"""

FORMATTED_TOTAL_LINES_SQL = f"""
WITH {_VALID_RECORDS}, t AS (SELECT subscriber, {_SUMS} FROM valid GROUP BY subscriber)
SELECT subscriber, concat_ws(chr(9), subscriber, CAST(up_packets AS VARCHAR), CAST(down_packets AS VARCHAR),
       CAST(up_payload AS VARCHAR), CAST(down_payload AS VARCHAR)) AS line
FROM t
"""

BUCKETED_TOTALS_SQL = f"""
WITH {_VALID_RECORDS}, t AS (SELECT subscriber, {_SUMS} FROM valid GROUP BY subscriber),
b AS (SELECT CAST(CASE WHEN length(subscriber) = 11 THEN 0 ELSE 1 END AS INTEGER) AS bucket, * FROM t)
SELECT bucket, subscriber, up_packets, down_packets, up_payload, down_payload,
       CAST(row_number() OVER (PARTITION BY bucket ORDER BY subscriber) AS BIGINT) AS position
FROM b
"""

DEDUPLICATED_TOTALS_SQL = f"""
WITH once AS (SELECT DISTINCT source_file, line_no, line FROM access_log),
parsed AS (SELECT {_PARTS} AS p FROM once),
valid AS (SELECT p[2] AS subscriber, TRY_CAST(p[7] AS BIGINT) AS up_packets, TRY_CAST(p[8] AS BIGINT) AS down_packets,
          TRY_CAST(p[9] AS BIGINT) AS up_payload, TRY_CAST(p[10] AS BIGINT) AS down_payload FROM parsed WHERE {_VALID})
SELECT subscriber, {_SUMS} FROM valid GROUP BY subscriber
"""

GATEWAY_TOTALS_SQL = f"""
WITH {_VALID_RECORDS}
SELECT split_part(source_file, '/', 1) AS gateway, subscriber, {_SUMS}
FROM valid GROUP BY split_part(source_file, '/', 1), subscriber
"""

TYPED_TRAFFIC_RECORDS_SQL = f"""
WITH {_VALID_RECORDS}
SELECT source_file, line_no, subscriber, up_packets, down_packets, up_payload, down_payload FROM valid
"""

QUALITY_REASON_COUNTS_SQL = f"""
WITH t AS (SELECT regexp_replace(line, '\\r$', '') AS l FROM access_log),
p AS (SELECT l, string_split(l, chr(9)) AS p FROM t),
r AS (SELECT CASE WHEN l = '' THEN 'blank'
                  WHEN len(p) < 10 THEN 'short'
                  WHEN NOT {_COUNTERS_OK} THEN 'bad_number'
                  WHEN NOT {_strict(_TRIM.format('p[1]'))} THEN 'bad_time'
                  ELSE 'ok' END AS reason FROM p)
SELECT reason, count(*) AS n FROM r GROUP BY reason
"""

_TIMED = f"""
parsed AS (SELECT source_file, line_no, line, {_PARTS} AS p FROM access_log),
timed AS (SELECT source_file, line_no, line, p[2] AS subscriber, p[1] AS raw_time,
                 CAST({_TRIM.format('p[1]')} AS BIGINT) AS report_ms
          FROM parsed WHERE {_TIME_OK})
"""

FIRST_LAST_SEEN_SQL = f"""
WITH {_TIMED}
SELECT subscriber, min(report_ms) AS first_ms, max(report_ms) AS last_ms, count(*) AS records
FROM timed GROUP BY subscriber
"""

_ROW_KEY = "subscriber || ':' || strftime(make_timestamp(report_ms * 1000), '%Y%m%d%H%M%S')"

ROW_KEYS_SQL = f"""
WITH {_TIMED}
SELECT source_file, line_no, {_ROW_KEY} AS row_key FROM timed
"""

REJECTED_IMPORT_LINES_SQL = f"""
WITH parsed AS (SELECT source_file, line_no, line, {_PARTS} AS p FROM access_log)
SELECT source_file, line_no, line FROM parsed WHERE NOT coalesce({_TIME_OK}, false)
"""

ROW_KEY_COLLISIONS_SQL = f"""
WITH {_TIMED}, keyed AS (SELECT DISTINCT source_file, line_no, line, report_ms, {_ROW_KEY} AS row_key FROM timed)
SELECT row_key, count(*) AS lines, min(report_ms) AS first_ms, max(report_ms) AS last_ms
FROM keyed GROUP BY row_key HAVING count(*) >= 2
"""

_IMPORT_PUTS = f"""
{_TIMED},
puts AS (
  SELECT {_ROW_KEY} AS row_key, 'cf' AS family, 'date' AS qualifier, raw_time AS value, report_ms AS version FROM timed
  UNION ALL
  SELECT {_ROW_KEY}, 'cf', 'phonenum', subscriber, report_ms FROM timed)
"""

IMPORTED_CELLS_SQL = f"""
WITH {_IMPORT_PUTS}
SELECT row_key, family, qualifier, arg_max(value, (version, value)) AS value, max(version) AS version
FROM puts GROUP BY row_key, family, qualifier
"""

UPSERTED_CELLS_SQL = f"""
WITH {_IMPORT_PUTS},
everything AS (SELECT * FROM puts UNION ALL SELECT row_key, family, qualifier, value, version FROM cell_puts)
SELECT row_key, family, qualifier, arg_max(value, (version, value)) AS value, max(version) AS version
FROM everything GROUP BY row_key, family, qualifier
"""

DIRECTION_RECORDS_SQL = f"""
WITH {_VALID_RECORDS}
SELECT source_file, line_no, subscriber, 'up' AS direction, up_packets AS packets, up_payload AS payload FROM valid
UNION ALL
SELECT source_file, line_no, subscriber, 'down', down_packets, down_payload FROM valid
"""

_TIMED_RECORDS = f"""
parsed AS (SELECT source_file, {_PARTS} AS p FROM access_log),
timed AS (
  SELECT source_file, p[2] AS subscriber, TRY_CAST({_TRIM.format('p[1]')} AS BIGINT) AS ms,
         TRY_CAST(p[7] AS BIGINT) AS up_packets, TRY_CAST(p[8] AS BIGINT) AS down_packets,
         TRY_CAST(p[9] AS BIGINT) AS up_payload, TRY_CAST(p[10] AS BIGINT) AS down_payload
  FROM parsed WHERE {_VALID} AND {_TIME_OK})
"""


def _floor_div(x: str, by: int) -> str:
    return f"(({x}) // {by} - CASE WHEN ({x}) % {by} < 0 THEN 1 ELSE 0 END)"


HOURLY_TOTALS_SQL = f"""
WITH {_TIMED_RECORDS}
SELECT subscriber, {_floor_div('ms', 3600000)} AS epoch_hour, {_SUMS} FROM timed GROUP BY ALL
"""

STATUS_COUNTS_SQL = f"""
WITH parsed AS (SELECT {_PARTS} AS p FROM access_log)
SELECT p[11] AS status, p[6] AS site_type, count(*) AS n FROM parsed WHERE len(p) >= 11 GROUP BY ALL
"""

SUBSCRIBER_SESSIONS_SQL = f"""
WITH {_TIMED_RECORDS},
marked AS (SELECT *, CASE WHEN ms::HUGEINT - lag(ms) OVER w > 1800000 THEN 1 ELSE 0 END AS starts
           FROM timed WINDOW w AS (PARTITION BY subscriber ORDER BY ms)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY subscriber ORDER BY ms RANGE UNBOUNDED PRECEDING) AS session FROM marked)
SELECT subscriber, min(ms) AS start_ms, max(ms) AS end_ms, count(*) AS records,
       CAST(sum(up_payload) AS BIGINT) AS up_payload, CAST(sum(down_payload) AS BIGINT) AS down_payload
FROM numbered GROUP BY subscriber, session
"""

GATEWAY_CAPACITY_SQL = f"""
WITH {_TIMED_RECORDS},
busy AS (SELECT split_part(source_file, '/', 1) AS gateway, {_floor_div('ms', 300000)} AS slot,
                sum(up_payload::HUGEINT + down_payload) AS bytes FROM timed GROUP BY ALL),
days AS (SELECT DISTINCT gateway, {_floor_div('slot', 288)} AS day FROM busy),
slots AS (SELECT gateway, day, day * 288 + i AS slot FROM days, range(288) r(i)),
ranked AS (SELECT gateway, day, coalesce(bytes, 0) AS bytes,
                  row_number() OVER (PARTITION BY gateway, day ORDER BY coalesce(bytes, 0) DESC) AS place
           FROM slots LEFT JOIN busy USING (gateway, slot))
SELECT gateway, day, CAST(sum(bytes) AS BIGINT) AS total_bytes, CAST(max(bytes) AS BIGINT) AS peak_bytes,
       CAST(max(bytes) FILTER (place = 15) AS BIGINT) AS p95_bytes
FROM ranked GROUP BY gateway, day
"""

ALLOWANCE_EXCEEDED_SQL = f"""
WITH once AS (SELECT DISTINCT source_file, line_no, line FROM access_log),
parsed AS (SELECT {_PARTS} AS p FROM once),
used AS (SELECT p[2] AS subscriber, CAST({_TRIM.format('p[1]')} AS BIGINT) AS ms,
                CAST(p[9] AS HUGEINT) + CAST(p[10] AS HUGEINT) AS bytes FROM parsed WHERE {_VALID} AND {_TIME_OK}),
daily AS (SELECT *, {_floor_div('ms', 86400000)} AS day FROM used),
running AS (SELECT *, sum(bytes) OVER (PARTITION BY subscriber, day ORDER BY ms RANGE UNBOUNDED PRECEDING) AS so_far FROM daily)
SELECT subscriber, day, min(ms) FILTER (so_far > 1000000) AS exceeded_ms, CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM running GROUP BY subscriber, day HAVING max(so_far) > 1000000
"""

# The most sessions are open at some session's start, or at the start of an hour.
GATEWAY_PEAK_SESSIONS_SQL = f"""
WITH {_TIMED_RECORDS},
rows AS (SELECT DISTINCT split_part(source_file, '/', 1) AS gateway, subscriber, ms FROM timed),
marked AS (SELECT *, CASE WHEN ms - lag(ms) OVER w > 1800000 THEN 1 ELSE 0 END AS starts
           FROM rows WINDOW w AS (PARTITION BY gateway, subscriber ORDER BY ms)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY gateway, subscriber ORDER BY ms) AS session FROM marked),
sessions AS (SELECT gateway, min(ms) AS a, max(ms) AS b FROM numbered GROUP BY gateway, subscriber, session),
hours AS (SELECT gateway, a, b, unnest(range({_floor_div('a', 3600000)}, {_floor_div('b', 3600000)} + 1)) AS epoch_hour FROM sessions),
moments AS (SELECT DISTINCT gateway, epoch_hour, greatest(a, epoch_hour * 3600000) AS at FROM hours),
open AS (SELECT m.gateway, m.epoch_hour, m.at, count(*) AS n FROM moments m
         JOIN hours h ON h.gateway = m.gateway AND h.epoch_hour = m.epoch_hour AND m.at BETWEEN h.a AND h.b GROUP BY ALL)
SELECT gateway, epoch_hour, max(n) AS peak_sessions FROM open GROUP BY ALL
"""

RETENTION_SQL = f"""
WITH {_TIMED},
days AS (SELECT DISTINCT subscriber, {_floor_div('report_ms', 86400000)} AS day FROM timed),
firsts AS (SELECT subscriber, min(day) AS first_day FROM days GROUP BY subscriber)
SELECT first_day, day - first_day AS days_later, count(*) AS subscribers FROM days JOIN firsts USING (subscriber) GROUP BY ALL
"""

STATUS_AS_OF_SQL = f"""
WITH {_TIMED},
statuses AS (SELECT regexp_extract(row_key, '(?s)^(.*):', 1) AS subscriber, version, max(value) AS status FROM cell_puts
             WHERE family = 'cf' AND qualifier = 'status' AND contains(row_key, ':') GROUP BY ALL)
SELECT t.source_file, t.line_no, t.subscriber, t.report_ms, s.version, s.status
FROM timed t ASOF LEFT JOIN statuses s ON t.subscriber = s.subscriber AND t.report_ms >= s.version
"""

TRAFFIC_ROLLUP_SQL = f"""
WITH parsed AS (SELECT source_file, {_PARTS} AS p FROM access_log),
timed AS (SELECT split_part(source_file, '/', 1) AS gateway, p[6] AS site_type, CAST({_TRIM.format('p[1]')} AS BIGINT) AS ms,
                 CAST(p[7] AS BIGINT) AS up_packets, CAST(p[8] AS BIGINT) AS down_packets,
                 CAST(p[9] AS BIGINT) AS up_payload, CAST(p[10] AS BIGINT) AS down_payload FROM parsed WHERE {_VALID} AND {_TIME_OK}),
hourly AS (SELECT *, {_floor_div('ms', 3600000)} AS epoch_hour FROM timed)
SELECT grouping(gateway) + grouping(epoch_hour) + grouping(site_type) AS level, gateway, epoch_hour, site_type, {_SUMS}
FROM hourly GROUP BY ROLLUP (gateway, epoch_hour, site_type)
"""
