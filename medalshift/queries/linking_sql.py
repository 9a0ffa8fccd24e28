"""DuckDB reference SQL for the entity resolution queries."""

COMMITTEE_LINEAGE = """
WITH RECURSIVE memberships AS (
    SELECT DISTINCT athlete_id, noc FROM entries WHERE noc IS NOT NULL
), links AS (
    SELECT DISTINCT a.noc AS here, b.noc AS there FROM memberships a JOIN memberships b USING (athlete_id)
), reach(noc, relative) AS (
    SELECT noc, noc FROM memberships
    UNION
    SELECT noc, there FROM reach JOIN links ON here = relative
)
SELECT noc, min(relative) AS family, count(*) AS family_size FROM reach GROUP BY noc"""
