-- Rows the splice drops, with the reason.
SELECT o.month, o.office_code, o.occupation_name, o.metric_name, o.value, o.unit, o.source_file,
       CASE WHEN r.release_id IS NULL THEN 'unlisted_release' ELSE 'outside_period' END AS reason
FROM indicator_obs o LEFT JOIN release_periods r ON r.release_id = o.source_file
WHERE r.release_id IS NULL OR NOT (o.month BETWEEN r.start_month AND r.end_month)
