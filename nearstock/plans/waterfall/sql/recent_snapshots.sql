-- uses: dated_snapshots
-- The rows of the eight replenishment files before the reported week.
SELECT * FROM dated_snapshots
WHERE file_date BETWEEN DATE '2017-04-04' AND DATE '2017-05-23' AND dayofweek(file_date) = 2
