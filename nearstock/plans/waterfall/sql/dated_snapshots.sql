-- The rows of all replenishment files, with the date written in them.
SELECT *, try_strptime(regexp_extract(reco_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'), '%d/%m/%Y')::DATE AS reco_day
FROM recommendation
