"""DuckDB reference queries for :mod:`tillsight.jobs.baskets`."""

from tillsight.jobs.shared_sql import INTEGER_PATTERN

PARSED_BASKET_LINES = f"""
    SELECT basket_id, pieces,
           list_filter(pieces, lambda piece: regexp_full_match(piece, '{INTEGER_PATTERN}'))::BIGINT[]
               AS item_ids,
           (len(pieces) - len(item_ids))::INT AS rejected_count
    FROM (
        SELECT basket_id, CASE WHEN regexp_full_match(item_list, ',+') THEN []
                               ELSE string_split(rtrim(item_list, ','), ',') END AS pieces
        FROM sold_baskets
    )
"""

BUSIEST_MERCHANT_BASKETS = """
    SELECT basket_id, business_id, item_list, dt FROM sold_baskets
    WHERE business_id = (
        SELECT business_id FROM sold_baskets WHERE business_id IS NOT NULL
        GROUP BY business_id ORDER BY count(*) DESC, business_id LIMIT 1
    )
"""

FIRST_MERCHANT_BASKETS = """
    SELECT basket_id, business_id, item_list FROM sold_baskets WHERE business_id IS NOT NULL
    QUALIFY dense_rank() OVER (ORDER BY business_id) <= 49
"""

MERCHANT_BASKET_COUNTS = """
    SELECT business_id, count(*) AS basket_count, count(DISTINCT item_list) AS distinct_lists
    FROM sold_baskets GROUP BY business_id
"""

ITEM_WEIGHTS = f"""
    SELECT item_id, count(*) AS total_count, count(DISTINCT basket_id) AS basket_count,
           total_count * ln((SELECT count(item_list) + 1 FROM sold_baskets) / (basket_count + 1))
               AS weight
    FROM (SELECT basket_id, unnest(item_ids) AS item_id FROM ({PARSED_BASKET_LINES}))
    GROUP BY item_id
"""

BASKET_ITEM_CELLS = """
    SELECT business_id,
           list_filter(string_split(item_list, ','), lambda piece: piece <> '') AS items,
           len(items)::INT AS item_count
    FROM sold_baskets WHERE business_id IS NOT NULL AND item_list IS NOT NULL
"""
