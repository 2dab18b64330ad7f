-- Per release present in the data: span, distinct months, rows, trusted period, rows outside it.
SELECT o.source_file, min(o.month) AS first_month, max(o.month) AS last_month,
       count(DISTINCT o.month)::BIGINT AS distinct_months, count(*)::BIGINT AS row_count,
       max(r.start_month) AS trusted_start, max(r.end_month) AS trusted_end,
       sum(CASE WHEN r.release_id IS NOT NULL AND o.month BETWEEN r.start_month AND r.end_month THEN 0 ELSE 1 END)::BIGINT AS rows_outside
FROM indicator_obs o LEFT JOIN release_periods r ON r.release_id = o.source_file
GROUP BY o.source_file
