"""DuckDB reference SQL for the statistical queries."""

from medalshift.queries.common_sql import COHORT, STUDY


def _correlation_sql(x: str, y: str) -> str:
    return f"nullif(corr({x}, {y}), 'NaN'::DOUBLE) AS corr_{x}_{y}"


def _linear_regression_sql(y: str, x: str) -> str:
    can_fit = f"count(DISTINCT {x}) > 1"
    is_y_constant = f"count(DISTINCT {y}) = 1"
    return f"""count(*) AS n_pairs, if({can_fit}, regr_slope({y}, {x}), NULL) AS slope,
       if({can_fit}, regr_intercept({y}, {x}), NULL) AS intercept,
       if({can_fit}, if({is_y_constant}, 1, regr_r2({y}, {x})), NULL) AS r2"""


CORR_MEDALS_ATHLETES = (
    f"{STUDY} SELECT {_correlation_sql('medals', 'athletes')} FROM region_years"
)

COHORT_TREND_CORR = f"""{STUDY}
SELECT {_correlation_sql("year", "medals")}, {_correlation_sql("year", "athletes")}, {_correlation_sql("medals", "athletes")}
FROM (
    SELECT year, sum(medals) AS medals, count(DISTINCT athlete_id) AS athletes
    FROM scored WHERE region IN {COHORT} GROUP BY year
)"""

LOG_POINTS = f"{STUDY} SELECT * FROM logs"

DEVIATION_RATIO = f"""{STUDY}, deviations AS (
    SELECT log_medals AS y, log_entries AS x, y - avg(y) OVER () AS dy, x - avg(x) OVER () AS dx FROM logs
)
SELECT avg(y) AS mean_y, avg(x) AS mean_x, if(abs(sum(dy)) <= 1e-9 * count(*), 0, sum(dy)) AS dev_sum_y,
       if(abs(sum(dx)) <= 1e-9 * count(*), 0, sum(dx)) AS dev_sum_x, dev_sum_y / nullif(dev_sum_x, 0) AS ratio
FROM deviations"""

OLS_POOLED = f"{STUDY} SELECT {_linear_regression_sql('ln(medals)', 'ln(entries)')} FROM totals WHERE medals > 0 AND entries > 0"

OLS_BY_YEAR = f"{STUDY} SELECT year, {_linear_regression_sql('medals', 'athletes')} FROM region_years GROUP BY year"

FIT_BASELINE_WEIGHTS = f"""{STUDY}, weighted AS (
    SELECT *, sum((rate_post - rate_pivot) * (rate_pre - rate_pivot)) OVER sports
              / nullif(sum((rate_pre - rate_pivot) ** 2) OVER sports, 0) AS best,
           if(best IS NULL, 0.8, least(greatest(best, 0), 1)) AS w
    FROM rates WHERE rate_pre + rate_pivot + rate_post IS NOT NULL WINDOW sports AS (PARTITION BY sport)
)
SELECT sport, count(*) AS n_rows, max(w) AS weight_pre,
       avg((rate_post - w * rate_pre - (1 - w) * rate_pivot) ** 2) AS mse_fitted,
       avg((rate_post - 0.8 * rate_pre - 0.2 * rate_pivot) ** 2) AS mse_default
FROM weighted GROUP BY sport"""
