"""DuckDB statements of what the integer-file queries return (view ``number_lines``)."""

_PARTS = r"string_split(regexp_replace(line, '\r$', ''), chr(9))"


def _strict(x: str) -> str:
    return f"(regexp_full_match({x}, '[+-]?[0-9]+') AND try_cast({x} AS BIGINT) IS NOT NULL)"


_PAIRS = f"""
parsed AS (SELECT source_file, {_PARTS} AS p FROM number_lines),
pairs AS (SELECT TRY_CAST(p[1] AS BIGINT) AS a, TRY_CAST(p[2] AS BIGINT) AS b
          FROM parsed WHERE len(p) >= 2 AND {_strict('p[1]')} AND {_strict('p[2]')})
"""

GROUP_MIN_SQL = f"WITH {_PAIRS} SELECT a, min(b) AS min_b FROM pairs GROUP BY a"

GROUP_MIN_MAX_SQL = f"WITH {_PAIRS} SELECT b, min(a) AS min_a, max(a) AS max_a FROM pairs GROUP BY b"

DISTINCT_PAIR_POSITIONS_SQL = f"""
WITH {_PAIRS}, d AS (SELECT DISTINCT a, b FROM pairs)
SELECT a AS first, b AS second, row_number() OVER (ORDER BY a, b) AS position FROM d
"""

DESCENDING_TRIPLE_POSITIONS_SQL = f"""
WITH parsed AS (SELECT {_PARTS} AS p FROM number_lines WHERE contains(source_file, '/triples/')),
t AS (SELECT TRY_CAST(p[1] AS BIGINT) AS a, TRY_CAST(p[2] AS BIGINT) AS b, TRY_CAST(p[3] AS BIGINT) AS c
      FROM parsed WHERE len(p) >= 3 AND {_strict('p[1]')} AND {_strict('p[2]')} AND {_strict('p[3]')})
SELECT a, b, c, row_number() OVER (ORDER BY a DESC, b DESC, c DESC) AS position FROM t
"""

GROUP_POSITIONS_SQL = f"""
WITH {_PAIRS}
SELECT a, b, row_number() OVER (PARTITION BY a ORDER BY b) AS position FROM pairs
"""

GROUP_VALUE_SUMMARY_SQL = f"""
WITH {_PAIRS}
SELECT a, count(*) AS n_values, min(b) AS min_b, max(b) AS max_b, count(DISTINCT b) AS distinct_b
FROM pairs GROUP BY a
"""

TAGGED_VALUE_TOTALS_SQL = f"""
WITH {_PAIRS}
SELECT a AS key, CAST(sum(b) AS BIGINT) AS total FROM pairs GROUP BY a
"""
