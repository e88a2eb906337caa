-- uses: dated_orders
WITH judged AS (
    SELECT 'standard' AS filter_set, *, approve_date_key BETWEEN 20170301 AND 20170900 AS in_period,
           is_first_party = 1 AS by_seller, category_id NOT IN (21651, 21726) AS in_category,
           unit_status NOT IN ('created', 'cancelled', 'on_hold') AS in_status
    FROM dated_orders
    UNION ALL
    SELECT 'custom', *, approve_date_key BETWEEN 20170401 AND 20170700, seller_key IN (1, 2, 3, 4, 5, 31, 32),
           category_id <> 21651, unit_status NOT IN ('created', 'on_hold')
    FROM dated_orders
)
SELECT filter_set, bu,
       CASE WHEN in_period IS NOT TRUE THEN 'date'
            WHEN by_seller IS NOT TRUE THEN 'seller'
            WHEN in_category IS NOT TRUE THEN 'category'
            WHEN is_pre_order IS DISTINCT FROM 0 THEN 'pre_order'
            WHEN is_back_order IS DISTINCT FROM 0 THEN 'back_order'
            WHEN in_status IS NOT TRUE THEN 'status'
            WHEN is_exchange IS DISTINCT FROM 0 THEN 'exchange'
            WHEN is_replacement IS DISTINCT FROM 0 THEN 'replacement'
            WHEN is_duplicate IS DISTINCT FROM 0 THEN 'duplicate'
            WHEN is_freebie IS DISTINCT FROM 0 THEN 'freebie'
            WHEN upper(item_type) IS DISTINCT FROM 'PHYSICAL' THEN 'item_type'
            ELSE 'kept' END AS outcome,
       count(*) AS row_count, coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(sales_amount), 0) AS gmv
FROM judged
GROUP BY ALL
