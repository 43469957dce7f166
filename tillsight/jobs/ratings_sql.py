"""DuckDB reference queries for the deterministic results of :mod:`tillsight.jobs.ratings`."""

from tillsight.jobs.shared_sql import DECIMAL_PATTERN, INTEGER_PATTERN

PARSED_RATING_LINES = f"""
    SELECT line_id, source_file,
           coalesce(regexp_full_match(fields[1], '{INTEGER_PATTERN}')
                AND regexp_full_match(fields[2], '{INTEGER_PATTERN}')
                AND regexp_full_match(fields[3], '{DECIMAL_PATTERN}'), false) AS is_valid,
           CASE WHEN is_valid THEN try_cast(fields[1] AS BIGINT) END AS member_id,
           CASE WHEN is_valid THEN try_cast(fields[2] AS BIGINT) END AS item_id,
           CASE WHEN is_valid THEN try_cast(fields[3] AS DOUBLE) END AS rating
    FROM (SELECT *, string_split(raw_line, ',') AS fields FROM rating_lines)
"""
