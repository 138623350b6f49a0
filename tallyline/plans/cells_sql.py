"""DuckDB statements of what the cell-table queries return (views ``cell_puts``, ``cell_requests``)."""

_TABLE = """
c AS (SELECT row_key, family, qualifier, arg_max(value, (version, value)) AS value, max(version) AS version
      FROM cell_puts GROUP BY row_key, family, qualifier)
"""

CURRENT_CELLS_SQL = f"WITH {_TABLE} SELECT * FROM c"

CELL_LOOKUPS_SQL = f"""
WITH {_TABLE}
SELECT r.request_id, r.row_key, c.value
FROM cell_requests r JOIN c ON r.row_key = c.row_key AND r.family = c.family AND r.qualifier = c.qualifier
WHERE r.kind = 'get'
"""

CELL_ROWS_SQL = f"""
WITH {_TABLE}, rows AS (
  SELECT row_key, map_from_entries(list((family || ':' || qualifier, value))) AS cells FROM c GROUP BY row_key)
SELECT row_key, cells, row_number() OVER (ORDER BY row_key) AS position FROM rows
"""

PROBE_DAY_CELLS_SQL = f"""
WITH {_TABLE}
SELECT * FROM c WHERE row_key >= '12000000000:20250303' AND row_key < '12000000000:20250304'
"""

PHONENUM_COLUMN_SQL = f"""
WITH {_TABLE}
SELECT row_key, value FROM c WHERE family = 'cf' AND qualifier = 'phonenum'
"""

CELLS_AFTER_DELETES_SQL = f"""
WITH {_TABLE}
SELECT * FROM c WHERE row_key NOT IN (SELECT row_key FROM cell_requests WHERE kind = 'delete')
"""

CELL_HISTORY_SQL = """
SELECT row_key, family, qualifier,
       row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, value DESC) AS position, version, value
FROM (SELECT DISTINCT row_key, family, qualifier, version, value FROM cell_puts)
"""
