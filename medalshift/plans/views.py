"""Persistent views over the stored tables, for analysts who work in SQL.

The catalog can only store a view as SQL text, so these reimplement the operators of the same names. Tests
verify that each view matches its operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from medalshift.config import DEFAULTS, PERIODS, StudyConfig
from medalshift.operators.relational import union_all
from medalshift.plans.tables import FACT, TEAM_SIZES
from medalshift.sources.warehouse import Warehouse, to_sql_literal

# These views do not depend on the config, so they are never replaced and any analyst edits are preserved.
KEPT_IF_PRESENT = ("entry_medals", "medal_leaderboard")


def publish_views(warehouse: Warehouse, config: StudyConfig = DEFAULTS) -> list[str]:
    """Publish the views over the fact and team size tables, and return their names."""
    queries = _build_view_queries(warehouse.database, config)
    for name, query in queries.items():
        warehouse.create_view(name, query, replace=name not in KEPT_IF_PRESENT)
    return list(queries)


def view_names() -> list[str]:
    """Return the names of the views created by ``publish_views``."""
    return list(_build_view_queries("", DEFAULTS))


def count_view_rows(warehouse: Warehouse, views: list[str]) -> DataFrame:
    """Return the row count of each view."""
    counts = [
        warehouse.table(name).agg(
            lit(name).alias("view_name"), count("*").alias("row_count")
        )
        for name in views
    ]
    return union_all(counts)


def _build_view_queries(db: str, config: StudyConfig) -> dict[str, str]:
    """Return the SQL query for each view, in dependency order."""
    excluded = ", ".join(to_sql_literal(event) for event in config.not_team_events)
    totals_queries = {
        f"totals_{period}": f"""
            SELECT '{period}' AS period, region, sport, event,
                   sum(gold + silver + bronze) AS medals, count(athlete_id) AS entries
            FROM {db}.{FACT} WHERE year {comparison} {config.pivot_year:d}
            GROUP BY region, sport, event"""
        for period, comparison in zip(PERIODS, "<=>", strict=True)
    }
    size_expr = f"coalesce(team_size, {config.default_team_size:d})"
    selected_size_expr = f"max({size_expr})" if config.largest_size_only else size_expr
    sizes_query = f"SELECT event, {selected_size_expr} AS team_size FROM {db}.{TEAM_SIZES} GROUP BY ALL"
    # Every panel event is in the fact table, so join the size lookup instead of event_team_sizes to save a scan.
    sized_panel = f"""
        {db}.totals_pre AS earlier
        JOIN {db}.totals_pivot AS middle USING (region, event)
        JOIN {db}.totals_post AS later USING (region, event)
        LEFT JOIN ({sizes_query}) USING (event)"""
    return {
        "entry_medals": f"SELECT year, region, sport, event, gold + silver + bronze AS medals FROM {db}.{FACT}",
        "medal_leaderboard": f"""
            SELECT region, sum(medals) AS total_medals FROM {db}.entry_medals
            GROUP BY region HAVING total_medals > 0 ORDER BY total_medals DESC""",
        "team_events": f"""
            SELECT DISTINCT event FROM {db}.{FACT}
            WHERE gold = 1 {f"AND (event IN ({excluded})) IS NOT TRUE" if excluded else ""}
            GROUP BY sport, event, year HAVING count(*) > 1""",
        "event_team_sizes": f"""
            SELECT event, {size_expr} AS team_size
            FROM (SELECT DISTINCT event FROM {db}.{FACT}) LEFT JOIN ({sizes_query}) USING (event)""",
        **totals_queries,
        "medal_rates": f"""
            SELECT region, middle.sport, event,
                   try_divide(earlier.medals, earlier.entries) AS rate_pre,
                   try_divide(middle.medals, middle.entries) AS rate_pivot,
                   try_divide(later.medals, later.entries) AS rate_post
            FROM {sized_panel}""",
        "entries_per_edition": f"""
            SELECT region, middle.sport, event,
                   earlier.entries / {config.edition_counts.pre:d} AS avg_pre,
                   middle.entries AS entries_pivot,
                   later.entries / {config.edition_counts.post:d} AS avg_post
            FROM {sized_panel}""",
        "log_points": f"""
            SELECT region, sport, event, ln(medals) AS log_medals, ln(entries) AS log_entries
            FROM ({" UNION ALL ".join(f"TABLE {db}.{name}" for name in totals_queries)})""",
    }
