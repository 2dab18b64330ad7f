-- How successive releases revised each value that at least two of them hold.
WITH held AS (
    SELECT o.month, o.office_code, regexp_replace(o.occupation_name, '^[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS occupation_name, o.metric_name,
           r.published_on, o.source_file, max(o.value) AS value
    FROM indicator_obs o LEFT JOIN release_periods r ON r.release_id = o.source_file
    GROUP BY ALL
),
steps AS (
    SELECT *, row_number() OVER releases AS place, lag(value) OVER releases AS earlier
    FROM held
    WINDOW releases AS (PARTITION BY month, office_code, occupation_name, metric_name
                        ORDER BY published_on NULLS FIRST, source_file)
)
SELECT month, office_code, occupation_name, metric_name, count(*) AS release_count,
       max(CASE WHEN place = 1 THEN value END) AS first_value, arg_max_null(value, place) AS last_value,
       count(*) FILTER (place > 1 AND value IS DISTINCT FROM earlier) AS revision_count,
       max(abs(value - earlier)) AS largest_change
FROM steps GROUP BY month, office_code, occupation_name, metric_name HAVING count(*) > 1
