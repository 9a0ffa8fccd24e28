"""DuckDB reference SQL for the panel queries."""

from medalshift.queries.common_sql import BLOC, COHORT, STUDY

PERIOD_TOTALS = f"{STUDY} SELECT * FROM totals"

BALANCED_PANEL = f"{STUDY} SELECT * FROM panel"

SIZED_PANEL = f"{STUDY} SELECT * FROM sized"

MEDAL_RATES = f"{STUDY} SELECT * FROM rates"

ENTRIES_PER_EDITION = f"""{STUDY}
SELECT region, sport, event, entries_pre / 4 AS avg_pre, entries_pivot, entries_post / 4 AS avg_post FROM sized"""

PANEL_ATTRITION = f"""{STUDY}, pairs AS (
    SELECT region, event, sum(medals) AS medals, sum(entries) AS entries,
           concat(max(period = 'pre')::INT, max(period = 'pivot')::INT, max(period = 'post')::INT) AS pattern
    FROM totals GROUP BY region, event
)
SELECT region, pattern, pattern = '111' AND region IS NOT NULL AND event IS NOT NULL AS kept,
       count(*) AS events, sum(medals)::BIGINT AS medals, sum(entries)::BIGINT AS entries
FROM pairs GROUP BY ALL"""

BLOC_MEDALS_BEFORE_AFTER = f"""{STUDY}
SELECT region, sport, sum(medals_pre + medals_pivot)::BIGINT AS medals_before,
       sum(medals_post)::BIGINT AS medals_after
FROM sized WHERE region = {BLOC} GROUP BY region, sport"""

BLOC_POOLED_RATES = f"""{STUDY}
SELECT region, sport, sum(medals_pre) / nullif(sum(entries_pre), 0) AS rate_pre,
       sum(medals_pivot) / nullif(sum(entries_pivot), 0) AS rate_pivot,
       sum(medals_post) / nullif(sum(entries_post), 0) AS rate_post
FROM sized WHERE region = {BLOC} GROUP BY region, sport"""

COHORT_PERIOD_TOTALS = f"{STUDY} SELECT sum(COLUMNS('^(medals|entries)_'))::BIGINT FROM panel WHERE region IN {COHORT}"

COHORT_MEDALS_BY_SPORT = f"""{STUDY}
SELECT region, sport, sum(COLUMNS('^medals_'))::BIGINT FROM panel WHERE region IN {COHORT} GROUP BY region, sport"""
