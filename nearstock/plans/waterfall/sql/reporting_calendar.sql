SELECT as_of, week_end - 6 AS week_start, week_end, week_end - 76 AS overdue_start, week_end - 28 AS depth_start,
       week_end - 11 AS snapshot_anchor, ((dayofyear(week_end) - 1) // 7 + 1)::INT AS week_num,
       strftime(week_end - 28, '%Y%m%d')::INT AS depth_start_key, strftime(week_end, '%Y%m%d')::INT AS week_end_key
FROM (SELECT as_of, as_of - (dayofweek(as_of) + 1)::INT AS week_end
      FROM (SELECT DISTINCT loaded_at::DATE AS as_of FROM order_unit))
