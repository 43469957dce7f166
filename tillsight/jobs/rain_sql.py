"""DuckDB reference queries for the deterministic results of :mod:`tillsight.jobs.rain`."""

LABELLED_MEASURES = """
    SELECT rained AS label,
           len(list_filter([temperature, humidity, pressure, wind_speed], lambda x: x <> 0))::INT
               AS stored_count,
           temperature, humidity, pressure, wind_speed
    FROM weather_readings
    WHERE rained IN (0, 1) AND isfinite(temperature) AND isfinite(humidity)
      AND isfinite(pressure) AND isfinite(wind_speed)
"""
