"""Compose the operators into a study with a single configuration."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from medalshift.config import DEFAULTS, PERIODS, StudyConfig
from medalshift.operators import descriptive, growth, panel, regression, teams
from medalshift.operators.fact import build_fact, entry_medals
from medalshift.operators.relational import filter_by_values, sum_by
from medalshift.sources.inputs import read_table
from medalshift.sources.team_sizes import literal_team_sizes

BY_REGION = ("region",)
BY_REGION_SPORT = ("region", "sport")


def growth_from_totals(
    totals: DataFrame,
    team_sizes: DataFrame | None,
    by: Sequence[str],
    config: StudyConfig = DEFAULTS,
) -> DataFrame:
    """Compute the medal growth ranking from stored, streamed or relabelled period totals."""
    sized_panel = panel.balanced_panel(
        _with_team_sizes(panel.lasting_events(totals), team_sizes, config)
    )
    return growth.absolute_growth(panel.medal_rates(sized_panel), by, config.weights)


def _with_team_sizes(
    events: DataFrame, team_sizes: DataFrame | None, config: StudyConfig
) -> DataFrame:
    sizes = (
        literal_team_sizes(events.sparkSession) if team_sizes is None else team_sizes
    )
    return teams.with_team_size(
        events, sizes, config.default_team_size, config.largest_size_only
    )


@dataclass(frozen=True, eq=False)
class Study:
    """The intermediate tables and reports of one study, as lazy DataFrames.

    ``team_sizes`` defaults to the built-in list of Winter team events. ``share`` is called once on each table used
    by multiple reports; pass a function that caches or materializes it to avoid recomputation.
    """

    fact: DataFrame
    team_sizes: DataFrame | None = None
    config: StudyConfig = DEFAULTS
    share: Callable[[DataFrame], DataFrame] | None = None

    @classmethod
    def from_entries(
        cls,
        entries: DataFrame,
        regions: DataFrame,
        team_sizes: DataFrame | None = None,
        config: StudyConfig = DEFAULTS,
    ) -> Study:
        """Create a study from raw entries."""
        return cls(build_fact(entries, regions, config), team_sizes, config)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULTS
    ) -> Study:
        """Create a study from the Parquet tables ``entries``, ``regions`` and ``team_sizes`` in ``data_dir``."""
        tables = [
            read_table(spark, data_dir, name)
            for name in ("entries", "regions", "team_sizes")
        ]
        return cls.from_entries(*tables, config)

    @cached_property
    def region_years(self) -> DataFrame:
        """Medals and distinct athletes per region and year."""
        return self._shared(descriptive.medals_and_athletes(self.fact))

    @cached_property
    def period_rows(self) -> DataFrame:
        """Each entry's contribution to the period totals."""
        return panel.period_rows(self.fact, self.config.pivot_year)

    @cached_property
    def period_totals(self) -> DataFrame:
        """Medals and entries per period, region, sport and event."""
        return self._shared(panel.period_totals(self.fact, self.config.pivot_year))

    @cached_property
    def lasting_events(self) -> DataFrame:
        """The (region, event) pairs present in all three periods."""
        # Reusing shared totals saves a scan. Computing them just for this would only add a shuffle.
        return self._shared(
            panel.lasting_events(self.period_totals if self.share else self.period_rows)
        )

    @cached_property
    def balanced_panel(self) -> DataFrame:
        """Period totals in wide format for the (region, event) pairs present in all three periods."""
        return panel.balanced_panel(self.lasting_events)

    @cached_property
    def sized_panel(self) -> DataFrame:
        """The balanced panel, with each row repeated for every team size of its event."""
        return panel.balanced_panel(
            self._shared(
                _with_team_sizes(self.lasting_events, self.team_sizes, self.config)
            )
        )

    @cached_property
    def medal_rates(self) -> DataFrame:
        """Medals per entry in each period, for every row of ``sized_panel``."""
        return panel.medal_rates(self.sized_panel)

    def medal_leaderboard(self) -> DataFrame:
        """Rank regions by total medals."""
        return descriptive.leaderboard(self._yearly_medals())

    def top_regions_by_year(self) -> DataFrame:
        """Return yearly medal counts for the top regions."""
        return descriptive.top_regions_by_year(
            self._yearly_medals(), self.config.top_regions
        )

    def athlete_snapshot_change(self) -> DataFrame:
        """Compare each region's athlete counts across the snapshot years."""
        return descriptive.athlete_snapshots(
            self.fact, self.config.snapshot_years, self.config.snapshot_smoothing
        )

    def gold_by_sport(self) -> DataFrame:
        """Return the gold medal winners in each sport for the snapshot years."""
        return descriptive.gold_snapshots(self.fact, self.config.snapshot_years)

    def team_events(self) -> DataFrame:
        """Return the events inferred to be team events."""
        return teams.team_events(self.fact, self.config.not_team_events)

    def corr_medals_athletes(self) -> DataFrame:
        """Compute the correlation between medals and delegation size across regions and years."""
        return regression.correlate(self.region_years, [("medals", "athletes")])

    def cohort_trend_corr(self) -> DataFrame:
        """Compute pairwise correlations between year, medals and athletes for the pooled cohort."""
        yearly_totals = descriptive.medals_and_athletes(
            self._cohort(self.fact), ["year"]
        )
        return regression.correlate(
            yearly_totals,
            [("year", "medals"), ("year", "athletes"), ("medals", "athletes")],
        )

    def medal_growth(self, by: Sequence[str] = BY_REGION) -> DataFrame:
        """Compute the main ranking: growth in medal rates after the pivot year."""
        return growth.absolute_growth(self.medal_rates, by, self.config.weights)

    def pivot_year_sweep(self, pivot_years: Sequence[int]) -> DataFrame:
        """Compute medal growth by region for each of ``pivot_years``, using a separate balanced panel for each."""
        events = _with_team_sizes(
            panel.aggregate_events_by_pivot(self.fact, pivot_years),
            self.team_sizes,
            self.config,
        )
        rates = panel.medal_rates(panel.build_panels_by_pivot(events))
        return growth.absolute_growth(
            rates, ["pivot_year", "region"], self.config.weights
        )

    def bloc_relative_growth(self, by: Sequence[str] = BY_REGION) -> DataFrame:
        """Compute the bloc's medal growth relative to its own baseline."""
        return self._relative_growth(self._bloc(self.medal_rates), by)

    def cohort_relative_growth(self, by: Sequence[str] = BY_REGION) -> DataFrame:
        """Compute each cohort member's medal growth relative to its own baseline."""
        return self._relative_growth(self._cohort(self.medal_rates), by)

    def entries_per_edition(self) -> DataFrame:
        """Compute the average entries per edition for each panel row."""
        return panel.entries_per_edition(self.sized_panel, self.config.edition_counts)

    def entry_growth_index(self) -> DataFrame:
        """Rank regions by growth in participation."""
        config = self.config
        return growth.entry_growth_index(
            self.entries_per_edition(),
            BY_REGION,
            config.weights,
            config.entry_smoothing,
        )

    def entry_shift(self) -> DataFrame:
        """Rank regions by the change in participation from the baseline."""
        return growth.entry_shift(self.sized_panel, BY_REGION, self.config.weights)

    def deviation_ratio(self) -> DataFrame:
        """Compute the ratio of the summed deviations of log medals to those of log entries."""
        return regression.deviation_ratio(
            regression.log_points(self.period_totals), "log_medals", "log_entries"
        )

    def ols_pooled(self) -> DataFrame:
        """Regress log medals on log entries, pooling all periods."""
        return regression.fit_least_squares(
            regression.log_points(self.period_totals), "log_medals", "log_entries"
        )

    def ols_by_year(self) -> DataFrame:
        """Regress medals on athletes across regions, separately for each year."""
        return regression.fit_least_squares(
            self.region_years, "medals", "athletes", ["year"]
        )

    def bloc_medals_before_after(self) -> DataFrame:
        """Return the bloc's medals per sport up to and after the pivot year."""
        return growth.medals_before_after(self._bloc(self.sized_panel), BY_REGION_SPORT)

    def bloc_pooled_rates(self) -> DataFrame:
        """Compute the bloc's medals per entry for each sport and period."""
        return growth.pooled_rates(self._bloc(self.sized_panel), BY_REGION_SPORT)

    def cohort_period_totals(self) -> DataFrame:
        """Sum the whole cohort's medals and entries per period, ignoring team sizes."""
        return sum_by(self._cohort(self.balanced_panel), [], panel.PANEL_MEASURES)

    def cohort_medals_by_sport(self) -> DataFrame:
        """Sum each cohort member's medals per sport and period, ignoring team sizes."""
        medal_columns = [f"medals_{period}" for period in PERIODS]
        return sum_by(self._cohort(self.balanced_panel), BY_REGION_SPORT, medal_columns)

    def reports(self) -> dict[str, Callable[[], DataFrame]]:
        """Return builders for a full run's descriptive, correlation, growth, regression and summary reports."""
        return {
            "medal_leaderboard": self.medal_leaderboard,
            "top_regions_by_year": self.top_regions_by_year,
            "athlete_snapshot_change": self.athlete_snapshot_change,
            "gold_by_sport": self.gold_by_sport,
            "corr_medals_athletes": self.corr_medals_athletes,
            "cohort_trend_corr": self.cohort_trend_corr,
            "medal_growth_region": self.medal_growth,
            "medal_growth_sport": partial(self.medal_growth, BY_REGION_SPORT),
            "bloc_relative_growth": self.bloc_relative_growth,
            "bloc_relative_growth_sport": partial(
                self.bloc_relative_growth, BY_REGION_SPORT
            ),
            "cohort_relative_growth": self.cohort_relative_growth,
            "cohort_relative_growth_sport": partial(
                self.cohort_relative_growth, BY_REGION_SPORT
            ),
            "entry_growth_index": self.entry_growth_index,
            "deviation_ratio": self.deviation_ratio,
            "ols_pooled": self.ols_pooled,
            "ols_by_year": self.ols_by_year,
            "bloc_medals_before_after": self.bloc_medals_before_after,
            "bloc_pooled_rates": self.bloc_pooled_rates,
            "cohort_period_totals": self.cohort_period_totals,
            "cohort_medals_by_sport": self.cohort_medals_by_sport,
            "entry_shift": self.entry_shift,
        }

    def _shared(self, df: DataFrame) -> DataFrame:
        return self.share(df) if self.share else df

    def _yearly_medals(self) -> DataFrame:
        return self.region_years if self.share else entry_medals(self.fact)

    def _relative_growth(self, rates: DataFrame, by: Sequence[str]) -> DataFrame:
        return growth.relative_growth(
            rates, by, self.config.weights, self.config.rate_smoothing
        )

    def _bloc(self, df: DataFrame) -> DataFrame:
        return filter_by_values(df, "region", [self.config.bloc_label])

    def _cohort(self, df: DataFrame) -> DataFrame:
        return filter_by_values(df, "region", self.config.cohort)
