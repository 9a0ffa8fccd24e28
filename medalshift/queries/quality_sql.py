"""DuckDB reference SQL for the data quality queries."""

from medalshift.queries.common_sql import (
    ENTRY_COLUMNS,
    ENTRY_RECORDS,
    HAS_MEDAL,
    STUDY,
    parse_integer_sql,
)

CSV_DAMAGED_LINES = f"""
SELECT line_id, file_name, line_no, line,
       CASE WHEN len(fields) < 8 THEN 'too_few_fields'
            WHEN len(fields) > 8 THEN 'too_many_fields'
            WHEN fields[1] IS NOT NULL AND {parse_integer_sql("fields[1]", "BIGINT")} IS NULL THEN 'bad_id'
            WHEN fields[5] IS NOT NULL AND {parse_integer_sql("fields[5]", "INT")} IS NULL THEN 'bad_year'
       END AS reason
FROM {ENTRY_RECORDS} WHERE reason IS NOT NULL"""

ENTRIES_PROFILE = " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
       count(DISTINCT {name}) AS distinct_count, max(length({name}::VARCHAR))::INT AS max_length
FROM entries""" for name in ENTRY_COLUMNS.split(", "))

ENTRY_VALIDATION = f"""
SELECT * FROM (
    SELECT {ENTRY_COLUMNS},
           CASE WHEN athlete_id IS NULL OR year IS NULL OR noc || games || sport || event IS NULL
                    THEN 'missing_value'
                WHEN NOT regexp_full_match(games, '[0-9]{{4}} (Winter|Summer)') THEN 'bad_games'
                WHEN year <> TRY_CAST(games[:4] AS INT) THEN 'year_mismatch'
                WHEN medal NOT IN ('Gold', 'Silver', 'Bronze', 'NA') THEN 'odd_medal'
                WHEN NOT EXISTS (SELECT 1 FROM regions WHERE regions.noc = entries.noc) THEN 'unknown_noc'
           END AS reason
    FROM entries
) WHERE reason IS NOT NULL"""

REPEATED_ENTRIES = f"""
SELECT athlete_id, games, event, count(*) AS copies, count(DISTINCT ({ENTRY_COLUMNS})) AS versions,
       greatest(count(*) FILTER ({HAS_MEDAL}) - 1, 0) AS surplus_medals
FROM entries WHERE athlete_id IS NOT NULL AND games IS NOT NULL AND event IS NOT NULL
GROUP BY athlete_id, games, event HAVING copies > 1"""

REGION_LOOKUP_AUDIT = f"""{STUDY}, codes AS (
    SELECT noc, count(*) AS entry_rows, count(*) FILTER ({HAS_MEDAL}) AS medals,
           (SELECT count(*) FROM regions WHERE regions.noc = slice.noc) AS lookup_rows,
           (SELECT max(region) FROM regions WHERE regions.noc = slice.noc) AS region
    FROM slice GROUP BY noc
)
SELECT noc, lookup_rows,
       CASE lookup_rows WHEN 0 THEN 'unlisted' WHEN 1 THEN if(region IS NULL, 'no_region', 'ok')
            ELSE 'repeated' END AS status,
       entry_rows, medals
FROM codes"""

TEAM_SIZE_AUDIT = f"""{STUDY}, detected AS (
    SELECT event FROM fact WHERE gold = 1 GROUP BY sport, event, year HAVING count(*) > 1
)
SELECT event, (SELECT count(DISTINCT trunc(team_size)) FROM team_sizes t WHERE t.event = e.event) AS listed_sizes,
       CASE WHEN NOT EXISTS (SELECT 1 FROM team_sizes t WHERE t.event = e.event) THEN 'unlisted'
            WHEN NOT EXISTS (SELECT 1 FROM fact f WHERE f.event = e.event) THEN 'not_held'
            WHEN (SELECT count(*) FROM event_sizes s WHERE s.event = e.event) > 1 THEN 'conflict'
            WHEN NOT EXISTS (SELECT 1 FROM detected d WHERE d.event = e.event) THEN 'not_detected'
            ELSE 'ok' END AS status
FROM (SELECT event FROM team_sizes UNION SELECT event FROM detected) e WHERE event IS NOT NULL"""
