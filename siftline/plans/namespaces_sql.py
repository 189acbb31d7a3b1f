"""Reference SQL for the row, distinct ID and column counts of the loaded tables."""

from siftline.presets.verticals import TABLES

LOADED_TABLE_SIZES = "\nUNION ALL".join(
    f"""
SELECT '{vertical}' AS vertical, '{table}' AS table_name, count(*) AS row_count, count(DISTINCT id) AS id_count,
       (SELECT count(*) FROM (DESCRIBE {table}))::INT AS column_count
FROM {table} AS loaded (id)"""
    for vertical, tables in TABLES.items()
    for table in tables
)
