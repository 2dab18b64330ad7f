-- Consecutive releases holding observations, and the months in which both hold data.
WITH pairs AS (
    SELECT lag(release_id) OVER (ORDER BY start_month, release_id) AS old_release, release_id AS new_release
    FROM release_periods WHERE release_id IN (SELECT source_file FROM indicator_obs)
),
months AS (SELECT DISTINCT source_file, month FROM indicator_obs)
SELECT p.old_release, p.new_release, min(o.month) AS first_month, max(o.month) AS last_month,
       count(*)::BIGINT AS overlap_months
FROM pairs p
JOIN months o ON o.source_file = p.old_release
JOIN months n ON n.source_file = p.new_release AND n.month = o.month
WHERE p.old_release IS NOT NULL
GROUP BY p.old_release, p.new_release
