"""DuckDB statements of what the word-count and text-scan queries return, used to check them.

Each statement reads the line table ``text_lines`` as a view.
"""

# A text line without its trailing CR and leading byte-order mark.
_CLEAN = r"regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '')"


def _delimited(x: str, sep: str) -> str:
    """Tokens of the line-oriented split: '' -> [''], only separators -> [], trailing ones dropped."""
    esc = {"\t": r"\t", ",": ","}[sep]
    return (
        f"(CASE WHEN {x} = '' THEN [''] WHEN regexp_full_match({x}, '{esc}+') THEN []::VARCHAR[] "
        f"ELSE string_split(regexp_replace({x}, '{esc}+$', ''), '{sep}') END)"
    )


_TAB_TOKENS = _delimited("l", "\t")
_WS_TOKENS = r"regexp_extract_all(l, '[^ \t\n\r\f]+')"

_TAB_TOKEN_ROWS = f"""
cleaned AS (SELECT source_file, line_no, {_CLEAN} AS l FROM text_lines),
tokens AS (SELECT source_file, line_no, unnest({_TAB_TOKENS}) AS token FROM cleaned)
"""

_WS_TOKEN_ROWS = f"""
cleaned AS (SELECT source_file, line_no, {_CLEAN} AS l FROM text_lines),
tokens AS (SELECT source_file, line_no, unnest({_WS_TOKENS}) AS token FROM cleaned)
"""

TAB_WORD_COUNTS_SQL = f"""
WITH {_TAB_TOKEN_ROWS}
SELECT token AS word, count(*) AS n FROM tokens GROUP BY token
"""

TAB_WORD_COUNTS_PER_FILE_SQL = f"""
WITH {_TAB_TOKEN_ROWS}
SELECT source_file, token AS word, count(*) AS n FROM tokens GROUP BY source_file, token
"""

WHITESPACE_WORD_COUNTS_SQL = f"""
WITH {_WS_TOKEN_ROWS}
SELECT token AS word, count(*) AS n FROM tokens GROUP BY token
"""

TWO_WAY_WORD_COUNTS_SQL = f"""
WITH {_WS_TOKEN_ROWS}, c AS (SELECT token AS word, count(*) AS n FROM tokens GROUP BY token)
SELECT CASE WHEN word < 'n' THEN 'a' ELSE 'b' END AS output, word, n FROM c
"""

ORDERED_WHITESPACE_COUNTS_SQL = f"""
WITH {_WS_TOKEN_ROWS}, c AS (SELECT token AS word, count(*) AS n FROM tokens GROUP BY token)
SELECT word, n, row_number() OVER (ORDER BY word) AS position FROM c
"""

PREFIX_ROUTED_COUNTS_SQL = f"""
WITH {_TAB_TOKEN_ROWS}, c AS (SELECT token AS word, count(*) AS n FROM tokens GROUP BY token)
SELECT CASE WHEN starts_with(word, 'hello') THEN 'hello' ELSE word END AS route, word, n FROM c
"""

BINARY_COUNT_RECORDS_SQL = f"""
WITH {_TAB_TOKEN_ROWS}, c AS (SELECT token AS word, count(*) AS n FROM tokens GROUP BY token)
SELECT word, n, encode(word) || unhex('09') || unhex(lpad(hex(n), 16, '0')) AS record FROM c
"""

COMPRESSED_COUNT_LINES_SQL = f"""
WITH {_TAB_TOKEN_ROWS}, c AS (SELECT token AS word, count(*) AS n FROM tokens GROUP BY token)
SELECT word || chr(9) || CAST(n AS VARCHAR) AS line FROM c
"""

TAB_TOKEN_POSITIONS_SQL = f"""
WITH cleaned AS (SELECT source_file, line_no, {_CLEAN} AS l FROM text_lines),
arr AS (SELECT source_file, line_no, {_TAB_TOKENS} AS t FROM cleaned)
SELECT source_file, line_no, CAST(i - 1 AS INTEGER) AS idx, t[i] AS token
FROM arr, range(1, len(t) + 1) r(i)
"""

WHITESPACE_TOKEN_POSITIONS_SQL = f"""
WITH cleaned AS (SELECT source_file, line_no, {_CLEAN} AS l FROM text_lines),
arr AS (SELECT source_file, line_no, {_WS_TOKENS} AS t FROM cleaned)
SELECT source_file, line_no, CAST(i - 1 AS INTEGER) AS idx, t[i] AS token
FROM arr, range(1, len(t) + 1) r(i)
"""

_LAST = f"""
cleaned AS (SELECT {_CLEAN} AS l FROM text_lines),
last AS (SELECT coalesce({_WS_TOKENS}[-1], '') AS word FROM cleaned)
"""

LAST_TOKEN_COUNTS_SQL = f"""
WITH {_LAST}
SELECT word, count(*) AS n FROM last GROUP BY word
"""

LAST_TOKEN_RECORDS_SQL = f"""
WITH {_LAST}, c AS (SELECT word, count(*) AS n FROM last GROUP BY word)
SELECT word, n, word || '----------' || CAST(n AS VARCHAR) || '/n/n' AS record FROM c
"""

SENSITIVE_LINE_COUNTS_SQL = r"""
SELECT 'Sensitive Words' AS counter_group, 'hello' AS counter_name,
       CAST(count(*) FILTER (WHERE contains(regexp_replace(line, '\r$', ''), 'hello')) AS BIGINT) AS n
FROM text_lines
"""

_KV = f"""
kv_lines AS (SELECT source_file, line_no, {_CLEAN} AS l FROM text_lines WHERE suffix(source_file, '.kv')),
kv AS (SELECT source_file, line_no,
              CASE WHEN strpos(l, chr(9)) > 0 THEN substr(l, 1, strpos(l, chr(9)) - 1) ELSE l END AS key,
              CASE WHEN strpos(l, chr(9)) > 0 THEN substr(l, strpos(l, chr(9)) + 1) ELSE '' END AS value
       FROM kv_lines)
"""

KEY_VALUE_TOKEN_ROWS_SQL = f"""
WITH {_KV}
SELECT source_file, line_no, 'key' AS side, key AS token, CAST(1 AS BIGINT) AS n FROM kv
UNION ALL
SELECT source_file, line_no, 'value', value, CAST(1 AS BIGINT) FROM kv
"""

MIXED_INPUT_COUNTS_SQL = f"""
WITH {_KV},
csv AS (SELECT {_CLEAN} AS l FROM text_lines WHERE suffix(source_file, '.csv')),
tokens AS (
  SELECT key AS token FROM kv UNION ALL SELECT value FROM kv
  UNION ALL SELECT unnest({_delimited("l", ",")}) FROM csv)
SELECT token AS word, count(*) AS n FROM tokens GROUP BY token
"""

KEY_VALUE_SPLIT_SQL = f"""
WITH cleaned AS (SELECT source_file, line_no, {_CLEAN} AS l FROM text_lines)
SELECT source_file, line_no,
       CASE WHEN strpos(l, chr(9)) > 0 THEN substr(l, 1, strpos(l, chr(9)) - 1) ELSE l END AS key,
       CASE WHEN strpos(l, chr(9)) > 0 THEN substr(l, strpos(l, chr(9)) + 1) ELSE '' END AS value
FROM cleaned
"""

LINE_BATCHES_SQL = r"""
SELECT source_file, line_no, CAST(floor((line_no - 1) / 2) AS BIGINT) AS batch_id,
       regexp_replace(line, '\r$', '') AS line
FROM text_lines
"""

FILE_WORD_RELEVANCE_SQL = r"""
WITH words AS (
  SELECT source_file, unnest(regexp_extract_all(regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', ''), '[^ \t\n\r\f,]+')) AS word
  FROM text_lines),
counts AS (SELECT source_file, word, count(*) AS n FROM words GROUP BY ALL),
spread AS (SELECT word, count(*) AS files FROM counts GROUP BY word)
SELECT source_file, word, n, files, n * ln((SELECT count(DISTINCT source_file) FROM text_lines)::DOUBLE / files) AS relevance
FROM counts JOIN spread USING (word)
"""

WORD_COLLOCATIONS_SQL = r"""
WITH words AS (
  SELECT regexp_extract_all(regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', ''), '[^ \t\n\r\f,]+') AS w FROM text_lines),
pairs AS (SELECT w[i] AS first, w[i + 1] AS second, count(*) AS n FROM (SELECT w, unnest(range(1, len(w))) AS i FROM words) GROUP BY ALL),
sums AS (SELECT first, second, n, sum(n) OVER (PARTITION BY first)::DOUBLE AS f, sum(n) OVER (PARTITION BY second)::DOUBLE AS s,
                sum(n) OVER ()::DOUBLE AS total FROM pairs),
cells AS (SELECT *, [n, f - n, s - n, total - f - s + n] AS o,
                 [f * s / total, f * (total - s) / total, (total - f) * s / total, (total - f) * (total - s) / total] AS e FROM sums),
scored AS (SELECT *, 2 * list_sum(list_transform([1, 2, 3, 4], lambda i: CASE WHEN o[i] > 0 THEN o[i] * ln(o[i] / e[i]) ELSE 0 END)) AS strength FROM cells)
SELECT first, second, n, strength FROM scored WHERE n > f * s / total AND strength >= 10.83
"""
