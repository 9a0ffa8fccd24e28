"""DuckDB reference SQL for the growth queries."""

from medalshift.queries.common_sql import (
    BLOC,
    COHORT,
    STUDY,
    medal_growth,
    build_study_ctes,
)


def _relative_growth(regions: str, group_cols: str) -> str:
    return f"""{STUDY}
SELECT {group_cols}, sum(rate_post / (0.8 * rate_pre + 0.2 * rate_pivot + 0.0001) - 1) AS medal_growth
FROM rates WHERE region IN {regions} GROUP BY {group_cols}"""


MEDAL_GROWTH_REGION = STUDY + medal_growth("region")

MEDAL_GROWTH_SPORT = STUDY + medal_growth("region, sport")

BLOC_RELATIVE_GROWTH = _relative_growth(f"({BLOC})", "region")

BLOC_RELATIVE_GROWTH_SPORT = _relative_growth(f"({BLOC})", "region, sport")

COHORT_RELATIVE_GROWTH = _relative_growth(COHORT, "region")

COHORT_RELATIVE_GROWTH_SPORT = _relative_growth(COHORT, "region, sport")

ENTRY_GROWTH_INDEX = f"""{STUDY}
SELECT region, sum(entries_post / 4 / (0.8 * entries_pre / 4 + 0.2 * entries_pivot + 0.1)) AS entry_growth
FROM sized GROUP BY region"""

ENTRY_SHIFT = f"""{STUDY}
SELECT region, (a + b)::BIGINT AS entries_before, b::BIGINT AS entries_pivot, c::BIGINT AS entries_post,
       1 - (0.8 * a::DOUBLE + 0.2 * b::DOUBLE) / nullif(c, 0) AS entry_shift
FROM (SELECT region, sum(entries_pre) AS a, sum(entries_pivot) AS b, sum(entries_post) AS c FROM sized GROUP BY 1)"""

OPEN_PANEL_GROWTH = f"""{STUDY}, pooled AS (
    SELECT region, event, period, coalesce(sum(medals) / nullif(sum(entries), 0), 0) AS rate
    FROM totals WHERE region IS NOT NULL AND event IS NOT NULL GROUP BY ALL
), gains AS (
    SELECT region, bool_and(period = 'post') AS is_new, bool_and(period <> 'post') AS has_ended,
           sum(rate * CASE period WHEN 'pre' THEN -0.8 WHEN 'pivot' THEN -0.2 ELSE 1 END) AS gain
    FROM pooled GROUP BY region, event
)
SELECT region, count(*) AS events, count(*) FILTER (is_new) AS new_events,
       count(*) FILTER (has_ended) AS ended_events, sum(gain) AS medal_growth
FROM gains GROUP BY region"""

ATHLETE_GROWTH = f"""{STUDY}
SELECT region, sum(if(year < 1988, athletes, 0)) / 4 AS avg_pre,
       sum(if(year = 1988, athletes, 0))::BIGINT AS athletes_pivot,
       sum(if(year > 1988, athletes, 0)) / 4 AS avg_post,
       avg_post / (0.8 * avg_pre + 0.2 * athletes_pivot + 0.1) AS growth_ratio
FROM region_years WHERE year IS NOT NULL GROUP BY region"""

GROUP_PERIOD_COMPARISON = f"""{STUDY}, pooled AS (
    SELECT CASE WHEN region = {BLOC} THEN 'bloc' WHEN region IN {COHORT} THEN 'cohort' ELSE 'other' END
               AS region_group,
           period, sum(medals) / nullif(sum(entries), 0) AS rate
    FROM totals WHERE region IS NOT NULL GROUP BY ALL
), changes AS (
    SELECT region_group, max(rate) FILTER (period = 'pre') AS rate_pre,
           max(rate) FILTER (period = 'pivot') AS rate_pivot, max(rate) FILTER (period = 'post') AS rate_post,
           rate_post - 0.8 * rate_pre - 0.2 * rate_pivot AS rate_change
    FROM pooled GROUP BY region_group
)
SELECT *, rate_change - (SELECT rate_change FROM changes WHERE region_group = 'other') AS excess_change
FROM changes"""

PIVOT_YEAR_SWEEP = " UNION ALL ".join(
    f"SELECT {year} AS pivot_year, * FROM ({build_study_ctes(pivot_year=year)} {medal_growth('region')})"
    for year in (1976, 1980, 1984, 1988, 1992, 1994, 1998)
)

SUMMER_STUDY_GROWTH = build_study_ctes(
    editions=str(
        tuple(f"{year} Summer" for year in (1980, 1984, 1988, 1992, 1996, 2000, 2004))
    ),
    bloc_members="(NULL)",
    pivot_year=1992,
    team_sizes="(SELECT event, max(team_size) AS team_size FROM team_sizes GROUP BY event)",
) + medal_growth("region, sport", 0.75, 0.25)

MEDAL_CHANGE_SOURCES = f"""{STUDY}, weighed AS (
    SELECT *, CASE period WHEN 'pre' THEN 0.8 / 4 WHEN 'pivot' THEN 0.2 ELSE 0 END AS earlier,
           if(period = 'post', 1 / 4, 0) AS later
    FROM totals WHERE region IS NOT NULL AND event IS NOT NULL
), per_event AS (
    SELECT region, sum(medals * earlier) AS m0, sum(medals * later) AS m1,
           sum(entries * earlier) AS n0, sum(entries * later) AS n1
    FROM weighed GROUP BY region, event
)
SELECT region, sum(m1 - m0) AS medal_change,
       sum(if(n0 > 0 AND n1 > 0, (n1 - n0) * m0 / n0, 0)) AS from_participation,
       sum(if(n0 > 0 AND n1 > 0, (m1 / n1 - m0 / n0) * n1, 0)) AS from_success,
       sum(if(n0 = 0 AND n1 > 0, m1 - m0, 0)) AS from_events_taken_up, sum(if(n1 = 0, m1 - m0, 0)) AS from_events_left
FROM per_event GROUP BY region"""
