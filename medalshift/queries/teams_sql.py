"""DuckDB reference SQL for the team queries."""

from medalshift.queries.common_sql import BLOC, COHORT, STUDY

_LARGEST_SIZES = (
    "(SELECT event, trunc(max(team_size))::INT AS size FROM team_sizes GROUP BY event)"
)

TEAM_EVENTS = f"{STUDY} SELECT DISTINCT event FROM fact WHERE gold = 1 GROUP BY sport, event, year HAVING count(*) > 1"

EVENT_TEAM_SIZES = f"{STUDY} SELECT * FROM event_sizes"

DERIVED_TEAM_SIZES = f"""{STUDY}, squads AS (
    SELECT event, count(DISTINCT athlete_id) AS size, count(*) OVER (PARTITION BY event, size) AS frequency
    FROM slice
    WHERE medal = 'Gold' AND athlete_id IS NOT NULL AND noc IS NOT NULL AND year IS NOT NULL AND event IS NOT NULL
    GROUP BY event, year, noc
)
SELECT event, first(size ORDER BY frequency DESC, size DESC) AS team_size, count(*) AS squads,
       min(size) AS min_size, max(size) AS max_size
FROM squads GROUP BY event HAVING team_size > 1"""

TEAM_ADJUSTED_MEDALS = f"""{STUDY}
SELECT region, sum(medals / if(size >= 1, size, 1)) AS adjusted_medals
FROM scored LEFT JOIN {_LARGEST_SIZES} USING (event) GROUP BY region"""

TEAM_ADJUSTED_GROWTH = f"""{STUDY}, adjusted AS (
    SELECT period, region, sport, medals / if(size >= 1, size, 1) AS wins
    FROM totals LEFT JOIN {_LARGEST_SIZES} USING (event)
)
SELECT region, sport, sum(if(period = 'pre', wins, 0)) / 4 AS avg_pre,
       sum(if(period = 'pivot', wins, 0)) AS avg_pivot, sum(if(period = 'post', wins, 0)) / 4 AS avg_post,
       avg_post - 0.8 * avg_pre - 0.2 * avg_pivot AS growth
FROM adjusted GROUP BY region, sport"""

TEAM_ADJUSTED_SUMMARY = f"""
SELECT level,
       CASE WHEN region = {BLOC} THEN 'bloc' WHEN region IN {COHORT} THEN 'cohort' ELSE 'other' END AS region_group,
       if(level = 'region', region, NULL) AS region, if(level = 'group_sport', sport, NULL) AS sport,
       sum(avg_pre) AS avg_pre, sum(avg_pivot) AS avg_pivot, sum(avg_post) AS avg_post, sum(growth) AS growth
FROM (SELECT *, unnest(['region', 'group', 'group_sport']) AS level FROM ({TEAM_ADJUSTED_GROWTH}))
GROUP BY 1, 2, 3, 4"""
