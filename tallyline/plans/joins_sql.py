"""DuckDB statement of the roster/score join (views ``roster_lines`` and ``score_lines``)."""


def _strict(x: str) -> str:
    return f"(regexp_full_match({x}, '[+-]?[0-9]+') AND try_cast({x} AS BIGINT) IS NOT NULL)"


NAME_VALUE_PAIRS_SQL = f"""
WITH r AS (SELECT regexp_replace(line, '\\r$', '') AS l FROM roster_lines),
names AS (SELECT TRY_CAST(substr(l, 1, strpos(l, chr(9)) - 1) AS BIGINT) AS id, substr(l, strpos(l, chr(9)) + 1) AS name
          FROM r WHERE strpos(l, chr(9)) > 0 AND {_strict("substr(l, 1, strpos(l, chr(9)) - 1)")}),
s AS (SELECT string_split(regexp_replace(line, '\\r$', ''), chr(9)) AS p FROM score_lines),
vals AS (SELECT TRY_CAST(p[1] AS BIGINT) AS id, TRY_CAST(p[2] AS BIGINT) AS value
         FROM s WHERE len(p) = 2 AND {_strict('p[1]')} AND {_strict('p[2]')})
SELECT name, value FROM names JOIN vals USING (id)
"""
