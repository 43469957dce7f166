"""DuckDB reference queries for :mod:`tillsight.jobs.orders`."""

from tillsight.jobs.shared_sql import CURRENT_ORDERS, IS_PAID

_DAILY_COUNTS_TEMPLATE = f"""
    SELECT system_id, business_id, business_type, trade_time::DATE AS stat_date,
           count(*) AS order_count
    FROM ({{orders}})
    WHERE {IS_PAID} AND trade_time >= '2015-01-01' AND trade_time < '2015-10-16'
    GROUP BY ALL
"""

DAILY_RECORD_COUNTS = _DAILY_COUNTS_TEMPLATE.format(orders="FROM trade_orders")

DAILY_CURRENT_ORDER_COUNTS = _DAILY_COUNTS_TEMPLATE.format(orders=CURRENT_ORDERS)

ORDER_DOCUMENTS = "SELECT * FROM trade_orders"

ORDER_ITEM_LINES = r"""
    SELECT line_id, array_to_string(
        list_transform(
            [line_id::TEXT, order_id::TEXT, business_id::TEXT, shop_id::TEXT, item_id::TEXT,
             item_name, qty::TEXT, price_cents::TEXT, remark],
            lambda cell: coalesce(cell, '\N')),
        chr(9)) AS line
    FROM order_items WHERE dt = '20151227'
"""

EXACT_MERCHANT_MEMBERS = """
    SELECT business_id, count(DISTINCT member_id) AS members FROM trade_orders
    WHERE business_id IS NOT NULL AND member_id IS NOT NULL GROUP BY business_id
"""
