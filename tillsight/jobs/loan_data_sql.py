"""DuckDB reference queries for :mod:`tillsight.jobs.loan_data`."""

from tillsight.jobs.shared_sql import DECIMAL_PATTERN, INTEGER_PATTERN, roc_auc_sql

_LOAN_CELLS_CTE = f"""
    WITH cut AS (
        SELECT line_id, source_file, source_file = 'training' AS is_training,
               string_split(rtrim(coalesce(raw_line, ''), ','), ',') AS fields,
               fields[-48:] AS cells,
               list_position(list_transform(
                   cells, lambda cell: regexp_full_match(cell, '{DECIMAL_PATTERN}|"{INTEGER_PATTERN}"')
               ), false) - 1 AS first_bad
        FROM loan_lines WHERE source_file IN ('training', 'scoring')
    ),
    checked AS MATERIALIZED (
        SELECT *, CASE
            WHEN fields = [''] THEN 'empty'
            WHEN len(fields) <> if(is_training, 50, 49) THEN 'field_count'
            WHEN is_training AND fields[1] NOT IN ('0', '1') THEN 'label'
            WHEN NOT is_training AND NOT regexp_full_match(fields[1], '{INTEGER_PATTERN}') THEN 'uid'
            WHEN first_bad IS NOT NULL THEN 'feature'
            ELSE 'ok' END AS verdict
        FROM cut
    ),
    single_cells AS MATERIALIZED (
        SELECT *, CASE WHEN cell LIKE '"%' THEN try_cast(trim(cell, '"') AS BIGINT) END AS code
        FROM (
            SELECT line_id, source_file, is_training,
                   CASE WHEN NOT is_training THEN try_cast(fields[1] AS BIGINT) END AS uid,
                   CASE WHEN is_training THEN try_cast(fields[1] AS INT) END AS label,
                   unnest(range(48))::INT AS feature, unnest(cells) AS cell
            FROM checked WHERE verdict = 'ok'
        )
    ),
    profile AS (
        SELECT feature, min(code) AS min_code, max(code) AS max_code FROM single_cells
        WHERE is_training AND code IS NOT NULL GROUP BY feature
    ),
    encoded AS (
        SELECT *, CASE
            WHEN cell = '-1' THEN 0
            WHEN code IS NOT NULL THEN (code - least(coalesce(min_code, 0), 0))::DOUBLE
            ELSE try_cast(cell AS DOUBLE) END AS value
        FROM single_cells LEFT JOIN profile USING (feature)
    )
"""

LINE_VALIDATION_RESULTS = f"""{_LOAN_CELLS_CTE}
    SELECT line_id, source_file, verdict,
           CASE WHEN verdict = 'feature' THEN first_bad::INT END AS bad_feature
    FROM checked
"""

CATEGORY_PROFILE = f"""{_LOAN_CELLS_CTE}
    SELECT *, greatest(32, max(arity) OVER ()) AS required_bins
    FROM (SELECT *, max_code - least(min_code, 0) + 1 AS arity FROM profile)
"""

ENCODED_FEATURES = f"""{_LOAN_CELLS_CTE}
    SELECT line_id, source_file, uid, label, list(value ORDER BY feature) AS features
    FROM encoded GROUP BY ALL
"""

UNSEEN_CATEGORIES = f"""{_LOAN_CELLS_CTE}
    SELECT line_id, feature, uid, code, CASE
        WHEN min_code IS NULL THEN 'no_profile'
        WHEN code < min_code THEN 'below'
        WHEN code > max_code THEN 'above' END AS problem
    FROM encoded WHERE NOT is_training AND code IS NOT NULL AND problem IS NOT NULL
"""

_FEATURES_AS_SCORES = (
    "SELECT feature AS owner, value AS score, label FROM encoded WHERE is_training"
)

FEATURE_RANKING = f"""{_LOAN_CELLS_CTE}
    SELECT feature, count(*) FILTER (cell = '-1') AS missing_count,
           CASE WHEN min(value) < max(value) AND min(label) < max(label)
                THEN corr(value, label) END AS pearson,
           any_value(roc_area) AS roc_area
    FROM (SELECT unnest(range(48))::INT AS feature)
    LEFT JOIN (FROM encoded WHERE is_training) USING (feature)
    LEFT JOIN ({roc_auc_sql(_FEATURES_AS_SCORES)}) ON owner = feature
    GROUP BY feature
"""
