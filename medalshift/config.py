"""Study configuration and defaults."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

PERIODS = ("pre", "pivot", "post")

# Regex for a valid ``games`` label.
EDITION_PATTERN = "[0-9]{4} (Winter|Summer)"


class Weights(NamedTuple):
    """Weights of the ``pre`` period and the pivot year in the growth baseline."""

    pre: float = 0.8
    pivot: float = 0.2


class MedalLabels(NamedTuple):
    """Case-sensitive medal labels used in the entries. Any other value counts as no medal."""

    gold: str = "Gold"
    silver: str = "Silver"
    bronze: str = "Bronze"


class EditionCounts(NamedTuple):
    """Number of editions before and after the pivot year, which itself counts as one edition."""

    pre: int = 4
    post: int = 4


def editions_of(season: str, years: Iterable[int]) -> tuple[str, ...]:
    """Build edition labels in the format of the ``games`` column, such as ``1988 Winter``."""
    return tuple(f"{year} {season}" for year in years)


# Years of the Winter editions that the default study covers.
WINTER_YEARS = (1972, 1976, 1980, 1984, 1988, 1992, 1994, 1998, 2002)

# The fifteen former Soviet republics, reported as one region so results are comparable before and after the break-up.
EX_SOVIET_REGIONS = (
    "Armenia",
    "Azerbaijan",
    "Belarus",
    "Estonia",
    "Georgia",
    "Kazakhstan",
    "Kyrgyzstan",
    "Latvia",
    "Lithuania",
    "Moldova",
    "Russia",
    "Tajikistan",
    "Turkmenistan",
    "Ukraine",
    "Uzbekistan",
)

# The Asian regions that the default study tracks as a cohort.
ASIAN_COHORT = ("China", "Japan", "Malaysia", "South Korea", "Taiwan")


@dataclass(frozen=True)
class StudyConfig:
    """Configuration for a study.

    Attributes:
        editions: The ``games`` labels to include.
        pivot_year: The year that defines the ``pre``, ``pivot`` and ``post`` periods.
        edition_counts: Divisors that convert a period's total to a per-edition average.
        weights: Weights of ``pre`` and ``pivot`` in the baseline that ``post`` is compared with.
        medal_labels: Labels of the three medals in the source data.
        bloc_members: Regions reported together under ``bloc_label``; empty for no bloc.
        cohort: Regions that get dedicated reports but are not merged.
        snapshot_years: Years shown side by side in the descriptive reports.
        top_regions: Number of top regions in the yearly medal report.
        snapshot_smoothing: Smoothing term added to athlete count denominators.
        rate_smoothing: Smoothing term added to baseline medal rate denominators.
        entry_smoothing: Smoothing term added to baseline entry or athlete count denominators.
        default_team_size: Fallback team size for events with no listed size.
        largest_size_only: Keep only the largest team size per event. If false, an event with two sizes counts twice.
        not_team_events: Events whose multiple golds are known to be ties rather than team wins.
    """

    editions: tuple[str, ...] = editions_of("Winter", WINTER_YEARS)
    pivot_year: int = 1988
    edition_counts: EditionCounts = EditionCounts()
    weights: Weights = Weights()
    medal_labels: MedalLabels = MedalLabels()
    bloc_members: tuple[str, ...] = EX_SOVIET_REGIONS
    bloc_label: str = "USSR/Ex-Soviet"
    cohort: tuple[str, ...] = ASIAN_COHORT
    snapshot_years: tuple[int, ...] = (1972, 1988, 2002)
    top_regions: int = 10
    snapshot_smoothing: float = 1.0
    rate_smoothing: float = 0.0001
    entry_smoothing: float = 0.1
    default_team_size: int = 1
    largest_size_only: bool = False
    not_team_events: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not self.editions:
            raise ValueError("a study needs at least one edition")
        if not self.snapshot_years or len(set(self.snapshot_years)) < len(
            self.snapshot_years
        ):
            raise ValueError(
                "snapshot_years needs at least one year, and no year twice"
            )
        if min(self.edition_counts) < 1:
            raise ValueError("edition_counts must be positive")

    def to_dict(self) -> dict[str, Any]:
        """Serialize the config to the format accepted by ``from_dict``."""
        return {
            name: value._asdict() if hasattr(value, "_asdict") else value
            for name, value in vars(self).items()
        }

    @classmethod
    def from_dict(cls, settings: Mapping[str, Any]) -> StudyConfig:
        """Build a config from parsed JSON, with lists for sequences and dicts like ``{"pre": 3}`` for named tuples."""
        nested_types = {
            "edition_counts": EditionCounts,
            "weights": Weights,
            "medal_labels": MedalLabels,
        }
        kwargs = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in settings.items()
        }
        return cls(
            **kwargs
            | {
                name: type_(**settings[name])
                for name, type_ in nested_types.items()
                if name in settings
            }
        )


DEFAULTS = StudyConfig()
