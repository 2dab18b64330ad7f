-- Years of the raw exports with other than twelve distinct months, over the whole table.
SELECT year(month)::BIGINT AS year, count(DISTINCT month)::BIGINT AS month_count
FROM trend_exports GROUP BY year(month) HAVING count(DISTINCT month) <> 12
