SELECT DISTINCT date_key FROM offer_fact WHERE is_first_party = 1 AND week_num = 18 AND date_key >= 20170410
