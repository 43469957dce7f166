"""DuckDB reference queries for the exact results of :mod:`tillsight.jobs.weather`."""

from tillsight.jobs.shared_sql import (
    average_rank_sql,
    roc_auc_sql,
    association_rules_sql,
)

_FORECASTS = """
    SELECT 0 AS owner, rain_chance AS score, rained AS label FROM weather_readings
    WHERE rained IN (0, 1) AND isfinite(rain_chance)
"""
_ATTRIBUTE_BASKETS = """
    SELECT 0 AS owner,
           ['season=' || nullif(season, ''), 'sky=' || nullif(sky, ''),
            'wind_dir=' || nullif(wind_dir, ''), 'visibility=' || nullif(visibility, ''),
            'haze=' || nullif(haze, '')] AS items
    FROM weather_readings
"""
_COEFFICIENTS = """
    count(*) AS pair_count,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x_rank, y_rank) END AS spearman
"""


def _ranked_pairs_sql(group_key: str, x: str, y: str) -> str:
    return f"""
        SELECT *, {average_rank_sql("x")} AS x_rank, {average_rank_sql("y")} AS y_rank
        FROM (SELECT {group_key} AS owner, {x} AS x, {y} AS y FROM weather_readings)
        WHERE owner IS NOT NULL AND isfinite(x) AND isfinite(y)
    """


WEATHER_CORRELATION = f"""
    SELECT {_COEFFICIENTS} FROM ({_ranked_pairs_sql("0", "temperature", "pressure")})
"""

STATION_CORRELATIONS = f"""
    SELECT owner AS station_id, {_COEFFICIENTS}
    FROM ({_ranked_pairs_sql("station_id", "humidity", "pressure")}) GROUP BY owner
"""

ATTRIBUTE_RULES = (
    f"SELECT * EXCLUDE (owner) FROM ({association_rules_sql(_ATTRIBUTE_BASKETS)})"
)

FORECAST_ERRORS = f"""
    SELECT count(*) AS row_count, avg((label - score) ** 2) AS mse,
           count(*) FILTER ((score > 0.5)::INT <> label) AS error_count,
           error_count / nullif(row_count, 0) AS error_rate
    FROM ({_FORECASTS})
"""

FORECAST_ROC_AREA = f"""
    SELECT coalesce(max(positives), 0) AS positives, coalesce(max(negatives), 0) AS negatives,
           max(roc_area) AS roc_area
    FROM ({roc_auc_sql(_FORECASTS)})
"""
