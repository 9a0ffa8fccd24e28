"""DuckDB reference SQL for the basic queries."""

from medalshift.queries.common_sql import BLOC, BLOC_MEMBERS, COHORT, STUDY


def _totals_sql(group_cols: str) -> str:
    return f"(SELECT {group_cols}, sum(medals)::BIGINT AS medals, count(athlete_id) AS entries FROM scored GROUP BY {group_cols})"


def _period_totals_sql(group_cols: str) -> str:
    sum_exprs = "sum(medals)::BIGINT AS medals, sum(entries)::BIGINT AS entries"
    return f"(SELECT period, {group_cols}, {sum_exprs} FROM totals GROUP BY period, {group_cols})"


START_LIST = "SELECT athlete_name AS athlete, noc AS committee, games AS edition, event FROM entries"

COHORT_ENTRIES = f"{STUDY} SELECT * FROM fact WHERE region IN {COHORT}"

LATER_CHAMPIONS = f"{STUDY} SELECT * FROM slice WHERE medal = 'Gold' AND year > 1988"

MEDAL_FLAGS = """
SELECT athlete_id, medal, if(medal = 'Gold', 1, 0) AS gold, if(medal = 'Silver', 1, 0) AS silver,
       if(medal = 'Bronze', 1, 0) AS bronze
FROM entries"""

SNAPSHOT_GOLD_FLAGS = f"""{STUDY}
SELECT athlete_id, sport, region, if(year = 1972, gold, 0) AS gold_1972, if(year = 1988, gold, 0) AS gold_1988,
       if(year = 2002, gold, 0) AS gold_2002
FROM fact"""

REPORTED_REGIONS = f"""{STUDY}
SELECT athlete_id, noc, region, if(region IN {BLOC_MEMBERS}, {BLOC}, region) AS reported_as
FROM slice LEFT JOIN regions USING (noc)"""

BEST_YEARS = f"{STUDY} SELECT region, count(*) AS years, max(medals) AS most_medals FROM region_years GROUP BY 1"

ENTRY_REGIONS = (
    "SELECT noc, athlete_id, games, region FROM entries LEFT JOIN regions USING (noc)"
)

SIZED_EVENT_TOTALS = f"""{STUDY}
SELECT t.*, team_size FROM {_totals_sql("event")} t JOIN event_sizes s ON t.event IS NOT DISTINCT FROM s.event"""

LASTING_SPORTS = f"""{STUDY}, sports AS {_period_totals_sql("region, sport")}
SELECT region, sport, a.medals AS medals_pre, a.entries AS entries_pre, b.medals AS medals_pivot,
       b.entries AS entries_pivot, c.medals AS medals_post, c.entries AS entries_post
FROM sports a JOIN sports b USING (region, sport) JOIN sports c USING (region, sport)
WHERE a.period = 'pre' AND b.period = 'pivot' AND c.period = 'post'"""

LISTED_EVENT_TOTALS = f"""{STUDY}
SELECT * FROM {_totals_sql("event")} JOIN event_sizes USING (event) WHERE event IN (SELECT event FROM team_sizes)"""

YEARS_OF_GOLD_WINNERS = f"""{STUDY}
SELECT * FROM {_totals_sql("region, year")} WHERE region IN (SELECT region FROM fact WHERE gold = 1)"""

MEDALS_AGAINST_MEAN = f"""{STUDY}
SELECT *, avg(medals) OVER () AS mean_medals, avg(entries) OVER () AS mean_entries FROM {_totals_sql("region")}"""

STACKED_SPORT_TOTALS = (
    f"{STUDY} SELECT sport, medals, entries FROM {_period_totals_sql('sport')}"
)

MEDALS_BY_SPORT_YEAR = f"{STUDY} SELECT region, sport, year, medals FROM {_totals_sql('region, sport, year')}"

ENTRIES_BY_SPORT = (
    f"{STUDY} SELECT region, sport, entries FROM {_totals_sql('region, sport')}"
)

ATHLETES_BY_SPORT = f"""{STUDY}
SELECT sport, sum(medals)::BIGINT AS medals, count(DISTINCT athlete_id) AS athletes FROM scored GROUP BY sport"""

PROGRAMME = "SELECT DISTINCT games, sport, event FROM entries"

SNAPSHOT_MEDALS = f"""{STUDY}
SELECT region, sum(if(year = 1972, medals, 0))::BIGINT AS medals_1972,
       sum(if(year = 1988, medals, 0))::BIGINT AS medals_1988,
       sum(if(year = 2002, medals, 0))::BIGINT AS medals_2002
FROM scored GROUP BY region"""

_MEDAL_SUMS = """sum(gold)::BIGINT AS gold, sum(silver)::BIGINT AS silver, sum(bronze)::BIGINT AS bronze,
       sum(medals)::BIGINT AS total_medals"""

STRONG_SPORTS = f"""{STUDY}
SELECT * FROM (SELECT region, sport, {_MEDAL_SUMS} FROM scored GROUP BY ALL) WHERE gold > 1 OR total_medals >= 10"""

BLOC_SPORT_TOTALS = (
    f"{STUDY} SELECT * FROM {_totals_sql('region, sport')} WHERE region = {BLOC}"
)

OVERALL_TOTALS = f"""{STUDY}
SELECT sum(medals)::BIGINT AS medals, count(athlete_id) AS entries, avg(year) AS mean_year FROM scored"""

CORRELATION_BY_SPORT = f"""{STUDY}
SELECT sport, nullif(corr(medals, entries), 'NaN'::DOUBLE) AS corr_medals_entries
FROM {_totals_sql("sport, region")} GROUP BY sport"""

REGION_EFFICIENCY = f"""{STUDY}
SELECT region, sum(medals) / nullif(count(athlete_id), 0) AS medals_per_entry,
       sum(gold - bronze)::BIGINT AS gold_surplus
FROM scored GROUP BY region"""

SPORT_STANDINGS = f"{STUDY} SELECT * FROM {_totals_sql('sport, region')}"

MOST_DECORATED = f"""{STUDY}
SELECT athlete_id, {_MEDAL_SUMS} FROM scored WHERE athlete_id IS NOT NULL AND medals > 0
GROUP BY athlete_id ORDER BY total_medals DESC, athlete_id LIMIT 10"""

MEDAL_BASELINES = f"""{STUDY}
SELECT region, 0.8 * (sum(medals) FILTER (period = 'pre'))::DOUBLE
               + 0.2 * (sum(medals) FILTER (period = 'pivot'))::DOUBLE AS baseline
FROM totals GROUP BY region"""

ENTRIES_PER_MEDAL = f"""{STUDY}
SELECT region, entries / nullif(medals, 0) AS plain, entries / (medals::DOUBLE + 0.1) AS smoothed
FROM {_totals_sql("region")}"""

LOG_YEARLY_MEDALS = f"{STUDY} SELECT region, year, ln(nullif(medals, 0)) AS log_medals FROM region_years"

FILLED_MEDALS = "SELECT athlete_id, games, coalesce(medal, 'NA') AS medal FROM entries"
