"""DuckDB reference SQL for the streaming query results after all available data is processed."""

from medalshift.queries.common_sql import (
    CSV_ENTRIES,
    STUDY,
    LATEST_VALID_UPDATES,
    medal_growth,
    build_study_ctes,
)

STREAM_FACT_INGEST = f"{build_study_ctes(CSV_ENTRIES)} SELECT * FROM fact"

STREAM_LEADERBOARD = f"""{STUDY}
SELECT region, sum(gold)::BIGINT AS gold, sum(silver)::BIGINT AS silver, sum(bronze)::BIGINT AS bronze,
       sum(medals)::BIGINT AS total_medals
FROM scored GROUP BY region HAVING total_medals > 0"""

STREAM_MEDAL_GROWTH = STUDY + medal_growth("region, sport")

STREAM_REGION_ATHLETES = (
    f"{STUDY} SELECT region, year, athletes FROM region_years WHERE athletes > 0"
)

STREAM_TEAM_EVENTS = f"""{STUDY}
SELECT sport, event, year, count(*) AS golds FROM slice WHERE medal = 'Gold' GROUP BY ALL HAVING golds > 1"""

STREAM_LATEST_UPDATES = f"SELECT athlete_id, games, event, update_id, kind, noc, medal FROM {LATEST_VALID_UPDATES}"

STREAM_DAILY_UPDATES = """
SELECT decided_at::DATE AS decided_day, sport, count(DISTINCT update_id) AS updates,
       count(DISTINCT update_id) FILTER (kind = 'remove') AS removals,
       count(DISTINCT update_id) FILTER (sent_at > decided_at + INTERVAL 24 HOUR) AS late_updates
FROM entry_updates WHERE decided_at IS NOT NULL GROUP BY ALL"""
