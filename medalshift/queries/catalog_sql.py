"""DuckDB reference SQL for the catalog queries."""

from medalshift.queries.common_sql import HAS_MEDAL, STUDY
from medalshift.sources.team_sizes import WINTER_TEAM_SIZES

ENTRIES_BY_EDITION = "SELECT games, count(*) AS entry_rows FROM entries GROUP BY games"

SCAN_ENTRIES = "SELECT * FROM entries"

STORED_MEDALLISTS = f"{STUDY} SELECT * FROM slice WHERE {HAS_MEDAL}"

REPLACED_MEDALLISTS = STORED_MEDALLISTS

EXTENDED_TEAM_SIZES = f"""
SELECT event, trunc(team_size)::INT AS team_size
FROM (
    SELECT * FROM team_sizes
    UNION ALL VALUES {", ".join(f"($${event}$$, {size})" for event, size in WINTER_TEAM_SIZES)}
)"""

CACHED_MEDAL_COUNTS = f"{STUDY} SELECT sport, medal, count(*) AS medals FROM slice WHERE {HAS_MEDAL} GROUP BY ALL"

GOLDS_THROUGH_VIEWS = f"{STUDY} SELECT noc, count(*) AS golds FROM slice WHERE medal = 'Gold' GROUP BY noc"
