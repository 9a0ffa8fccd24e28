"""Transform raw entries into the fact table used by every report. All steps support streaming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from medalshift.config import DEFAULTS, MedalLabels, StudyConfig
from medalshift.functions.columns import medal_indicator, recode
from medalshift.operators.relational import filter_by_values, lookup, one_hot_encode

SLICE_COLUMNS = ("athlete_id", "athlete_name", "noc", "year", "sport", "medal", "event")

FACT_TYPES = {
    "athlete_id": "bigint",
    "athlete_name": "string",
    "noc": "string",
    "year": "int",
    "sport": "string",
    "event": "string",
    "gold": "int",
    "silver": "int",
    "bronze": "int",
    "region": "string",
}
FACT_COLUMNS = tuple(FACT_TYPES)
FACT_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in FACT_TYPES.items())


def filter_editions(
    entries: DataFrame, editions: Sequence[str] = DEFAULTS.editions
) -> DataFrame:
    """Filter entries to the given editions. Matches on ``games`` because a year can have two editions."""
    return filter_by_values(entries, "games", editions).select(*SLICE_COLUMNS)


def enrich_entries(
    filtered_entries: DataFrame,
    regions: DataFrame,
    medal_labels: MedalLabels = DEFAULTS.medal_labels,
    bloc_members: Sequence[str] = DEFAULTS.bloc_members,
    bloc_label: str = DEFAULTS.bloc_label,
) -> DataFrame:
    """One-hot encode each entry's medal and look up its region by NOC, mapping bloc members to ``bloc_label``.

    An unmatched NOC gets a null region, and a duplicate NOC in the lookup table duplicates its entries. The bloc is
    recoded in the lookup table rather than per entry, so a downstream region filter can be pushed below the join.
    Input columns beyond ``SLICE_COLUMNS`` are preserved.
    """
    region_lookup = regions.select(
        "noc", recode("region", bloc_members, bloc_label).alias("region")
    )
    encoded = one_hot_encode(filtered_entries, "medal", medal_labels._asdict())
    extra_columns = [
        name for name in filtered_entries.columns if name not in SLICE_COLUMNS
    ]
    return lookup(encoded, region_lookup, ["noc"]).select(*FACT_COLUMNS, *extra_columns)


def build_fact_from_slice(
    filtered_entries: DataFrame, regions: DataFrame, config: StudyConfig = DEFAULTS
) -> DataFrame:
    """Build the fact table from entries already filtered by edition, using the study config."""
    return enrich_entries(
        filtered_entries,
        regions,
        config.medal_labels,
        config.bloc_members,
        config.bloc_label,
    )


def build_fact(
    entries: DataFrame, regions: DataFrame, config: StudyConfig = DEFAULTS
) -> DataFrame:
    """Build the fact table by filtering and enriching raw entries, using the study config."""
    return build_fact_from_slice(
        filter_editions(entries, config.editions), regions, config
    )


def entry_medals(fact: DataFrame) -> DataFrame:
    """Return each entry with its medal count, including zeros. A team medal counts once per team member."""
    return fact.select(
        "year", "region", "sport", "event", medal_indicator().alias("medals")
    )
