"""DuckDB statements of the user-table exports (view ``db_users``)."""

USER_TSV_LINES_SQL = r"""
SELECT id, CAST(id AS VARCHAR) || chr(9) || coalesce(name, '\N') AS line FROM db_users
"""

USER_CUSTOM_RECORDS_SQL = r"""
SELECT id,
       CASE WHEN name IS NULL THEN CAST(id AS VARCHAR) ELSE CAST(id AS VARCHAR) || '----------' || name END
       || chr(10) || chr(10) AS record
FROM db_users
"""

USER_ROWS_SQL = "SELECT id, name FROM db_users"

USER_EXPORT_LINES_SQL = r"""
SELECT id, name, CAST(id AS VARCHAR) || chr(9) || coalesce(name, '\N') AS line FROM db_users
"""
