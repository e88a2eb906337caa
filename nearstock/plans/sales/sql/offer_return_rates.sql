WITH filled AS (
    SELECT bu, offer_format, offer_class, offer_flag, coalesce(gross_units, 0) AS sold,
           coalesce(rto_units, 0) + coalesce(rvp_units, 0) AS back,
           coalesce(gross_amount, 0) - coalesce(rto_amount, 0) - coalesce(rvp_amount, 0) AS net
    FROM offer_fact WHERE is_first_party = 1
)
SELECT bu, offer_format, offer_class, sum(sold)::BIGINT AS units, sum(back)::BIGINT AS returned_units,
       sum(net) AS net_amount, sum(back) / nullif(sum(sold), 0) AS return_rate,
       (SELECT sum(b.back) / nullif(sum(b.sold), 0) FROM filled b
        WHERE b.offer_flag = 0 AND b.bu IS NOT DISTINCT FROM f.bu) AS baseline_rate
FROM filled f WHERE offer_flag = 1
GROUP BY bu, offer_format, offer_class
