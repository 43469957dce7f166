"""DuckDB reference queries for :mod:`tillsight.jobs.item_names`."""

from tillsight.jobs.shared_sql import (
    SOLD_NAMES,
    distinct_term_weights_sql,
    tokens,
    tf_idf_sql,
)

_SHOP_LINES = """
    SELECT DISTINCT {'shop': shop_id, 'line': line_id} AS doc, item_name AS text FROM order_items
    WHERE shop_id IS NOT NULL AND item_name IS NOT NULL
"""
_SHOP_TERMS = tf_idf_sql(
    f"SELECT DISTINCT doc.shop FROM ({_SHOP_LINES})",
    f"SELECT doc.shop AS doc, term FROM ({tokens(_SHOP_LINES)})",
)

SOLD_NAME_TERM_WEIGHTS = distinct_term_weights_sql(SOLD_NAMES)

CATALOGUE_NAME_TF_IDF = f"""
    WITH counted AS (
        SELECT doc AS item_id, term, count(*) AS tf, coalesce(any_value(df), 0) AS df
        FROM ({tokens("SELECT item_id AS doc, item_name AS text FROM goods")})
        LEFT JOIN (SELECT DISTINCT term, df FROM ({tf_idf_sql(SOLD_NAMES)})) USING (term)
        GROUP BY doc, term
    )
    SELECT *, tf * ln((SELECT count(item_name) + 1 FROM order_items) / (df + 1)) AS weight
    FROM counted
"""

SHOP_TOP_KEYWORDS = f"""
    SELECT doc AS shop_id,
           row_number() OVER (PARTITION BY doc ORDER BY round(tf * idf, 6) DESC, term)::INT
               AS place,
           term, tf, tf * idf AS weight
    FROM ({_SHOP_TERMS}) WHERE idf > 0
    QUALIFY place <= 10
"""
