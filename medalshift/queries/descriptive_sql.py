"""DuckDB reference SQL for the descriptive queries."""

from medalshift.queries.common_sql import BLOC_MEMBERS, HAS_MEDAL, STUDY, period

ENTRY_MEDALS = f"{STUDY} SELECT year, region, sport, event, medals FROM scored"

MEDAL_LEADERBOARD = f"""{STUDY}
SELECT region, sum(medals)::BIGINT AS total_medals FROM scored GROUP BY region HAVING total_medals > 0"""

TOP_REGIONS_BY_YEAR = f"""{STUDY}, leaders AS (
    SELECT region FROM scored WHERE medals > 0 GROUP BY region ORDER BY count(*) DESC, region NULLS LAST LIMIT 10
)
SELECT region, year, medals AS total_medals FROM region_years JOIN leaders USING (region)"""

ATHLETE_SNAPSHOT_CHANGE = f"""{STUDY}
SELECT region, count(*) FILTER (year = 1972) AS athletes_1972, count(*) FILTER (year = 1988) AS athletes_1988,
       count(*) FILTER (year = 2002) AS athletes_2002, athletes_2002 / (athletes_1972 + 1) AS change_ratio
FROM (SELECT DISTINCT region, year, athlete_id FROM fact) GROUP BY region"""

GOLD_BY_SPORT = f"""{STUDY}
SELECT sport, region, count(*) FILTER (year = 1972) AS gold_1972, count(*) FILTER (year = 1988) AS gold_1988,
       count(*) FILTER (year = 2002) AS gold_2002
FROM fact WHERE gold = 1 GROUP BY sport, region HAVING gold_1972 + gold_1988 + gold_2002 > 0"""

DOMINANT_REGION_BY_SPORT = f"""{STUDY}
SELECT sport, year, region, count(*) AS golds, golds / sum(golds) OVER (PARTITION BY sport, year) AS gold_share
FROM fact WHERE gold = 1 AND year IN (1972, 1988, 2002) AND sport IS NOT NULL AND region IS NOT NULL
GROUP BY sport, year, region QUALIFY rank() OVER (PARTITION BY sport, year ORDER BY golds DESC) = 1"""

REGION_YEAR_TOTALS = f"{STUDY} SELECT * FROM region_years"

BLOC_MEMBER_BREAKDOWN = f"""{STUDY}
SELECT *, medals / nullif(sum(medals) OVER (PARTITION BY period), 0) AS medal_share
FROM (
    SELECT {period()} AS period, region AS member, count(*) FILTER ({HAS_MEDAL}) AS medals,
           count(athlete_id) AS entries, count(DISTINCT athlete_id) AS athletes
    FROM slice JOIN regions USING (noc) WHERE year IS NOT NULL AND region IN {BLOC_MEMBERS} GROUP BY ALL
)"""

_MEASURES = "sum(medals)::BIGINT AS medals, count(athlete_id) AS entries, count(DISTINCT athlete_id) AS athletes"

MEDAL_ROLLUP = f"""{STUDY}
SELECT 'event' AS level, region, sport, event, {_MEASURES} FROM scored GROUP BY region, sport, event
UNION ALL SELECT 'sport', region, sport, NULL, {_MEASURES} FROM scored GROUP BY region, sport
UNION ALL SELECT 'region', region, NULL, NULL, {_MEASURES} FROM scored GROUP BY region
UNION ALL SELECT 'total', NULL, NULL, NULL, {_MEASURES} FROM scored HAVING count(*) > 0"""

EDITION_MEDAL_TABLE = f"""{STUDY}, awards AS (
    SELECT DISTINCT year, region, noc, event, gold, silver, bronze
    FROM scored WHERE medals > 0 AND year IS NOT NULL AND region IS NOT NULL AND event IS NOT NULL
)
SELECT *, (rank() OVER (PARTITION BY year ORDER BY gold DESC, silver DESC, bronze DESC))::INT AS place
FROM (
    SELECT year, region, sum(gold)::BIGINT AS gold, sum(silver)::BIGINT AS silver, sum(bronze)::BIGINT AS bronze
    FROM awards GROUP BY year, region
)"""

ATHLETE_TURNOVER = f"""{STUDY}, seen AS (
    SELECT DISTINCT athlete_id, region, year FROM fact
    WHERE athlete_id IS NOT NULL AND region IS NOT NULL AND year IS NOT NULL
), careers AS (
    SELECT now.region, now.year,
           max(other.year) FILTER (other.year < now.year) AS last_anywhere,
           max(other.year) FILTER (other.year < now.year AND other.region = now.region) AS last_here,
           max(other.year) FILTER (other.region = now.region) AS final_here
    FROM seen AS now JOIN seen AS other USING (athlete_id) GROUP BY athlete_id, now.region, now.year
)
SELECT region, year, count(*) AS athletes, count(*) FILTER (last_anywhere IS NULL) AS debutants,
       count(*) FILTER (last_here = last_anywhere) AS returners,
       count(*) FILTER (last_here IS DISTINCT FROM last_anywhere) AS arrivals,
       count(*) FILTER (final_here = year) AS leavers
FROM careers GROUP BY region, year"""
