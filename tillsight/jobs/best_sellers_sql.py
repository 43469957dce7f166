"""DuckDB reference queries for :mod:`tillsight.jobs.best_sellers`."""

from tillsight.jobs.baskets_sql import ITEM_WEIGHTS
from tillsight.jobs.item_names_sql import SOLD_NAME_TERM_WEIGHTS
from tillsight.jobs.shared_sql import (
    PAID_LINES,
    distinct_term_weights_sql,
    kmeans_thresholds_sql,
    tokens,
)

_TOTALS = "SELECT * FROM shop_totals WHERE shop_id IS NOT NULL AND isfinite(qty)"
_PAID_TOTALS = f"""
    SELECT shop_id, item_name, sum(qty)::BIGINT AS total_qty FROM ({PAID_LINES})
    WHERE shop_id IS NOT NULL AND item_name IS NOT NULL AND qty IS NOT NULL GROUP BY ALL
"""


def _above_threshold_sql(source_sql: str, group_key: str, value_col: str) -> str:
    return f"""
        WITH candidates AS MATERIALIZED ({source_sql})
        SELECT candidates.*, threshold FROM candidates
        JOIN ({kmeans_thresholds_sql(f"SELECT {group_key} AS owner, {value_col} AS value FROM candidates")})
            ON owner = {group_key}
        WHERE {value_col} >= threshold
    """


SHOP_TOP_ITEMS = f"""
    SELECT shop_id,
           row_number() OVER (PARTITION BY shop_id ORDER BY qty DESC, item_name NULLS LAST)::INT
               AS place,
           item_name, qty
    FROM ({_TOTALS}) QUALIFY place <= 10
"""

SHOP_HOT_THRESHOLDS = f"""
    SELECT shop_id, count(*) AS item_count, threshold FROM ({_TOTALS})
    JOIN ({kmeans_thresholds_sql(f"SELECT shop_id AS owner, qty AS value FROM ({_TOTALS})")})
        ON owner = shop_id
    GROUP BY ALL
"""

SHOP_HOT_ITEMS = _above_threshold_sql(_TOTALS, "shop_id", "qty")

PAID_ORDER_HOT_ITEMS = _above_threshold_sql(_PAID_TOTALS, "shop_id", "total_qty")

HOT_ITEM_KEYWORDS = distinct_term_weights_sql(f"""
    SELECT row_number() OVER () AS doc, item_name AS text FROM ({SHOP_HOT_ITEMS})
    WHERE item_name IS NOT NULL
""")

HOT_WORDS = _above_threshold_sql(SOLD_NAME_TERM_WEIGHTS, "0", "weight")

_HOT_ITEM_NAMES = f"""
    SELECT item_id AS doc, item_name AS text
    FROM goods JOIN ({_above_threshold_sql(ITEM_WEIGHTS, "0", "weight")}) USING (item_id)
"""

HOT_BASKET_ITEM_TERMS = f"""
    SELECT term, count(*) AS occurrences FROM ({tokens(_HOT_ITEM_NAMES)}) GROUP BY term
"""
