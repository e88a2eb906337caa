SELECT sku, sum(gross_units)::BIGINT AS offer_units
FROM offer_fact WHERE offer_flag = 1 AND is_first_party = 1 AND date_key BETWEEN 20170528 AND 20170603
GROUP BY sku
