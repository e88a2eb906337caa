-- uses: dated_orders, latest_unit_status
WITH ordered AS (
    SELECT order_item_id, min(day) AS approve_date, count(*) AS order_rows, sum(quantity) AS units,
           sum(sales_amount) AS gmv, sum(quantity) FILTER (unit_status = 'cancelled') AS cancelled_units,
           sum(quantity) FILTER (unit_status = 'returned') AS returned_units
    FROM dated_orders GROUP BY ALL
), reserved AS (
    SELECT order_item_id, count(*) AS reserved_units, count(*) FILTER (shipped) AS shipped_units,
           count(DISTINCT fc) FILTER (shipped) AS shipping_centres
    FROM (SELECT *, unit_status IN ('dispatched', 'delivered', 'returned') AS shipped FROM latest_unit_status)
    GROUP BY ALL
)
SELECT order_item_id, approve_date, coalesce(order_rows, 0) AS order_rows, coalesce(units, 0)::BIGINT AS units,
       coalesce(gmv, 0) AS gmv, coalesce(cancelled_units, 0)::BIGINT AS cancelled_units,
       coalesce(returned_units, 0)::BIGINT AS returned_units, coalesce(reserved_units, 0) AS reserved_units,
       coalesce(shipped_units, 0) AS shipped_units, coalesce(shipping_centres, 0) AS shipping_centres,
       coalesce(qty, 0)::BIGINT AS rvp_units, coalesce(val, 0) AS rvp_gmv, coalesce(offered, false) AS on_offer
FROM ordered
FULL JOIN reserved USING (order_item_id)
FULL JOIN (SELECT order_item_id, sum(rvp_qty) AS qty, sum(rvp_val) AS val FROM return_fact GROUP BY ALL)
    USING (order_item_id)
FULL JOIN (SELECT order_item_id, bool_or(offer_flag = 1) AS offered FROM offer_fact GROUP BY ALL) USING (order_item_id)
WHERE order_item_id IS NOT NULL
