"""DuckDB reference SQL for the loading queries."""

from medalshift.queries.common_sql import CSV_ENTRIES, CSV_REGIONS

LOAD_ENTRIES_CSV = f"SELECT * FROM {CSV_ENTRIES}"

CSV_STRINGS = f"SELECT * FROM {CSV_REGIONS}"

CSV_INFERRED = """
SELECT athlete_id, nullif(athlete_name, '') AS athlete_name, nullif(noc, '') AS noc, nullif(games, '') AS games,
       year, nullif(sport, '') AS sport, nullif(event, '') AS event, nullif(medal, '') AS medal
FROM entries"""

CSV_ALL_COLUMNS = """
SELECT update_id, nullif(kind, '') AS kind, athlete_id, nullif(athlete_name, '') AS athlete_name,
       nullif(noc, '') AS noc, nullif(games, '') AS games, year, nullif(sport, '') AS sport,
       nullif(event, '') AS event, nullif(medal, '') AS medal, decided_at, sent_at
FROM entry_updates"""
