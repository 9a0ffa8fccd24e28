"""DuckDB reference SQL for the storage queries."""

from medalshift.queries import descriptive_sql, growth_sql, panel_sql, statistics_sql
from medalshift.queries.common_sql import (
    CSV_ENTRIES,
    CSV_REGIONS,
    STUDY,
    medal_growth,
    build_study_ctes,
)

STUDY_END_TO_END = build_study_ctes(CSV_ENTRIES, CSV_REGIONS) + medal_growth("region")

EDITION_SLICE = f"{STUDY} SELECT * FROM slice"

ENRICHED_FACT = f"{STUDY} SELECT * FROM fact"

TEAM_SIZE_TABLE = "SELECT event, trunc(team_size)::INT AS team_size FROM team_sizes"

PUBLISH_VIEWS = f"""{STUDY}
SELECT 'entry_medals' AS view_name, count(*) AS row_count FROM fact
UNION ALL SELECT 'medal_leaderboard', count(*) FROM (SELECT DISTINCT region FROM scored WHERE medals > 0)
UNION ALL SELECT 'team_events', count(*)
          FROM (SELECT DISTINCT event FROM fact WHERE gold = 1 GROUP BY sport, event, year HAVING count(*) > 1)
UNION ALL SELECT 'event_team_sizes', count(*) FROM event_sizes
UNION ALL SELECT 'totals_pre', count(*) FROM totals WHERE period = 'pre'
UNION ALL SELECT 'totals_pivot', count(*) FROM totals WHERE period = 'pivot'
UNION ALL SELECT 'totals_post', count(*) FROM totals WHERE period = 'post'
UNION ALL SELECT 'medal_rates', count(*) FROM rates
UNION ALL SELECT 'entries_per_edition', count(*) FROM sized
UNION ALL SELECT 'log_points', count(*) FROM logs"""

CREATE_IF_ABSENT = """
SELECT unnest(['first', 'again']) AS attempt, count(*) AS table_rows,
       count(*) FILTER (medal = 'Gold') AS view_rows
FROM entries WHERE games = '1988 Winter'
UNION ALL SELECT 'replace', count(*), count(*) FILTER (medal = 'Silver') FROM entries"""

_REPORTS = {
    "top_regions_by_year": descriptive_sql.TOP_REGIONS_BY_YEAR,
    "athlete_snapshot_change": descriptive_sql.ATHLETE_SNAPSHOT_CHANGE,
    "gold_by_sport": descriptive_sql.GOLD_BY_SPORT,
    "corr_medals_athletes": statistics_sql.CORR_MEDALS_ATHLETES,
    "cohort_trend_corr": statistics_sql.COHORT_TREND_CORR,
    "medal_growth_region": growth_sql.MEDAL_GROWTH_REGION,
    "medal_growth_sport": growth_sql.MEDAL_GROWTH_SPORT,
    "bloc_relative_growth": growth_sql.BLOC_RELATIVE_GROWTH,
    "bloc_relative_growth_sport": growth_sql.BLOC_RELATIVE_GROWTH_SPORT,
    "cohort_relative_growth": growth_sql.COHORT_RELATIVE_GROWTH,
    "cohort_relative_growth_sport": growth_sql.COHORT_RELATIVE_GROWTH_SPORT,
    "entry_growth_index": growth_sql.ENTRY_GROWTH_INDEX,
    "deviation_ratio": statistics_sql.DEVIATION_RATIO,
    "bloc_medals_before_after": panel_sql.BLOC_MEDALS_BEFORE_AFTER,
    "bloc_pooled_rates": panel_sql.BLOC_POOLED_RATES,
    "cohort_period_totals": panel_sql.COHORT_PERIOD_TOTALS,
    "cohort_medals_by_sport": panel_sql.COHORT_MEDALS_BY_SPORT,
    "entry_shift": growth_sql.ENTRY_SHIFT,
}

REOPEN_STORED_STUDY = f"""
({STUDY} SELECT 'slice' AS name, 'table' AS kind, count(*) AS row_count FROM slice
 UNION ALL SELECT 'fact', 'table', count(*) FROM fact)
UNION ALL SELECT 'team_sizes', 'table', count(*) FROM team_sizes
UNION ALL SELECT view_name, 'view', row_count FROM ({PUBLISH_VIEWS})
""" + " ".join(
    f"UNION ALL SELECT '{name}', 'report', count(*) FROM ({query})"
    for name, query in _REPORTS.items()
)

DROP_STORED_TABLE = f"""{STUDY}
SELECT *, table_rows IS NOT NULL AS has_files, (SELECT count(*) FROM regions) AS neighbour_rows
FROM (
    SELECT 'stored' AS stage, count(*) AS table_rows FROM entries
    UNION ALL SELECT unnest(['dropped', 'dropped_later']), NULL
    UNION ALL SELECT 'recreated', count(*) FROM slice
    UNION ALL SELECT 'recreated_later', count(*) FROM fact
)"""
