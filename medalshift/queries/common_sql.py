"""Common table expressions (CTEs) and fragments shared by the DuckDB reference SQL."""

from medalshift.config import DEFAULTS

EDITIONS = str(DEFAULTS.editions)
BLOC_MEMBERS = str(DEFAULTS.bloc_members)
COHORT = str(DEFAULTS.cohort)
BLOC = "'USSR/Ex-Soviet'"
HAS_MEDAL = "coalesce(medal IN ('Gold', 'Silver', 'Bronze'), false)"
ENTRY_COLUMNS = "athlete_id, athlete_name, noc, games, year, sport, event, medal"


def period(pivot_year: int = 1988) -> str:
    """Build a SQL expression that maps ``year`` to the pre, pivot or post period."""
    return f"['pre', 'pivot', 'post'][sign(year::BIGINT - {pivot_year}) + 2]"


def build_study_ctes(
    entries: str = "entries",
    regions: str = "regions",
    editions: str = EDITIONS,
    bloc_members: str = BLOC_MEMBERS,
    pivot_year: int = 1988,
    team_sizes: str = "team_sizes",
) -> str:
    """Build a WITH clause defining ``slice``, ``fact``, ``totals``, ``panel``, ``sized``, ``rates`` and other CTEs."""
    return f"""
WITH slice AS (
    SELECT athlete_id, athlete_name, noc, year, sport, medal, event FROM {entries} WHERE games IN {editions}
), fact AS (
    SELECT athlete_id, athlete_name, noc, year, sport, event,
           (medal IS NOT DISTINCT FROM 'Gold')::INT AS gold,
           (medal IS NOT DISTINCT FROM 'Silver')::INT AS silver,
           (medal IS NOT DISTINCT FROM 'Bronze')::INT AS bronze,
           if(region IN {bloc_members}, {BLOC}, region) AS region
    FROM slice LEFT JOIN {regions} USING (noc)
), scored AS (
    SELECT *, gold + silver + bronze AS medals FROM fact
), region_years AS (
    SELECT region, year, sum(medals)::BIGINT AS medals, count(DISTINCT athlete_id) AS athletes
    FROM scored GROUP BY region, year
), event_sizes AS (
    SELECT DISTINCT event, coalesce(trunc(team_size)::INT, 1) AS team_size
    FROM (SELECT DISTINCT event FROM fact) LEFT JOIN {team_sizes} USING (event)
), totals AS (
    SELECT {period(pivot_year)} AS period, region, sport, event,
           sum(medals)::BIGINT AS medals, count(athlete_id) AS entries
    FROM scored WHERE year IS NOT NULL GROUP BY ALL
), panel AS (
    SELECT region, b.sport, event, a.medals AS medals_pre, a.entries AS entries_pre,
           b.medals AS medals_pivot, b.entries AS entries_pivot,
           c.medals AS medals_post, c.entries AS entries_post
    FROM totals a JOIN totals b USING (region, event) JOIN totals c USING (region, event)
    WHERE a.period = 'pre' AND b.period = 'pivot' AND c.period = 'post'
), sized AS (
    SELECT * FROM panel JOIN event_sizes USING (event)
), rates AS (
    SELECT region, sport, event, medals_pre / nullif(entries_pre, 0) AS rate_pre,
           medals_pivot / nullif(entries_pivot, 0) AS rate_pivot,
           medals_post / nullif(entries_post, 0) AS rate_post
    FROM sized
), logs AS (
    SELECT region, sport, event, ln(nullif(medals, 0)) AS log_medals, ln(nullif(entries, 0)) AS log_entries
    FROM totals
)
"""


def medal_growth(
    group_cols: str, weight_pre: float = 0.8, weight_pivot: float = 0.2
) -> str:
    """Build a query that computes medal rate growth per group from the ``rates`` CTE."""
    return f"""
SELECT {group_cols}, sum(rate_pre) + sum(rate_pivot) AS rate_before, sum(rate_post) AS rate_after,
       sum(rate_post) - {weight_pre} * sum(rate_pre) - {weight_pivot} * sum(rate_pivot) AS medal_growth
FROM rates GROUP BY {group_cols}"""


def split_lines_sql(table: str, header: str) -> str:
    """Build a subquery that parses CSV lines into ``fields``, skipping headers and blank lines; empty fields are null."""
    return f"""(
SELECT *, [nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
           FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*")+|[^,]*),', 1)] AS fields
FROM {table} WHERE line <> '{header}' AND trim(line, ' ') <> '')"""


def parse_integer_sql(expr: str, data_type: str) -> str:
    """Build a SQL expression that casts optionally signed digits to an integer; null if malformed or out of range."""
    return f"if(regexp_full_match({expr}, '[+-]?[0-9]+'), TRY_CAST({expr} AS {data_type}), NULL)"


STUDY = build_study_ctes()

ENTRY_RECORDS = split_lines_sql(
    "entry_lines", "ID,Name,NOC,Games,Year,Sport,Event,Medal"
)

CSV_ENTRIES = f"""(
SELECT {parse_integer_sql("fields[1]", "BIGINT")} AS athlete_id, fields[2] AS athlete_name, fields[3] AS noc,
       fields[4] AS games, {parse_integer_sql("fields[5]", "INT")} AS year, fields[6] AS sport,
       fields[7] AS event, fields[8] AS medal
FROM {ENTRY_RECORDS})"""

CSV_REGIONS = f"(SELECT fields[1] AS noc, fields[2] AS region FROM {split_lines_sql('region_lines', 'NOC,region')})"

LATEST_VALID_UPDATES = """(
SELECT * FROM entry_updates
WHERE kind IN ('put', 'remove') AND athlete_id IS NOT NULL AND games IS NOT NULL AND event IS NOT NULL
  AND decided_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY athlete_id, games, event ORDER BY decided_at DESC, update_id DESC) = 1)"""
