"""DuckDB reference SQL for the maintenance queries."""

from medalshift.queries.common_sql import (
    CSV_ENTRIES,
    CSV_REGIONS,
    ENTRY_COLUMNS,
    HAS_MEDAL,
    STUDY,
    LATEST_VALID_UPDATES,
    medal_growth,
    build_study_ctes,
)

APPEND_NEW_FILES = f"""{build_study_ctes(f"(SELECT * FROM entries UNION ALL SELECT * FROM {CSV_ENTRIES})")}
SELECT year, region, count(*) AS row_count, sum(medals)::BIGINT AS medals FROM scored GROUP BY year, region"""

MERGE_ENTRY_UPDATES = f"""
SELECT {ENTRY_COLUMNS} FROM entries ANTI JOIN {LATEST_VALID_UPDATES} USING (athlete_id, games, event)
UNION ALL SELECT {ENTRY_COLUMNS} FROM {LATEST_VALID_UPDATES} WHERE kind = 'put'"""

_KEYED_TOTALS = "SELECT struct_pack(period, region, sport, event) AS key, medals, entries FROM totals"

REFRESH_PERIOD_TOTALS = f"""
SELECT unnest(key), a.medals AS medals_old, a.entries AS entries_old, b.medals AS medals_new,
       b.entries AS entries_new
FROM ({STUDY} {_KEYED_TOTALS}) a
FULL JOIN ({build_study_ctes(f"({MERGE_ENTRY_UPDATES})")} {_KEYED_TOTALS}) b USING (key)
WHERE a.medals IS DISTINCT FROM b.medals OR a.entries IS DISTINCT FROM b.entries"""

RELOAD_EDITION = f"""
SELECT games, count(*) AS row_count, count(*) FILTER ({HAS_MEDAL}) AS medals,
       count(DISTINCT athlete_id) AS athletes
FROM (
    SELECT * FROM entries WHERE games IS DISTINCT FROM '1988 Winter'
    UNION ALL SELECT * FROM {CSV_ENTRIES} WHERE games = '1988 Winter'
) GROUP BY games"""

LOOKUP_REFRESH = f"""
SELECT region, count(*) FILTER (is_old) AS rows_old, count(*) FILTER (NOT is_old) AS rows_new,
       count(*) FILTER (is_old AND medals = 1) AS medals_old,
       count(*) FILTER (NOT is_old AND medals = 1) AS medals_new
FROM (
    ({STUDY} SELECT region, medals, true AS is_old FROM scored)
    UNION ALL ({build_study_ctes(regions=CSV_REGIONS)} SELECT region, medals, false FROM scored)
) GROUP BY region HAVING rows_old <> rows_new OR medals_old <> medals_new"""

_FINAL_ENTRIES = f"""(
SELECT {ENTRY_COLUMNS} FROM (SELECT * FROM entries UNION ALL SELECT * FROM {CSV_ENTRIES})
ANTI JOIN {LATEST_VALID_UPDATES} USING (athlete_id, games, event)
UNION ALL SELECT {ENTRY_COLUMNS} FROM {LATEST_VALID_UPDATES} WHERE kind = 'put')"""

STUDY_UPKEEP = f"""{build_study_ctes(_FINAL_ENTRIES, CSV_REGIONS)}
SELECT region, row_count, medals, medal_growth
FROM (SELECT region, count(*) AS row_count, sum(medals)::BIGINT AS medals FROM scored GROUP BY region)
LEFT JOIN ({medal_growth("region")}) USING (region)"""
