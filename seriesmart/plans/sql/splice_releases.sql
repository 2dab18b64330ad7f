-- Every release cut to its trusted period, all members, repeats kept.
WITH spliced AS (
    SELECT o.* FROM indicator_obs o
    WHERE EXISTS (SELECT 1 FROM release_periods r
                  WHERE r.release_id = o.source_file AND o.month BETWEEN r.start_month AND r.end_month)
)
SELECT month, office_code, occupation_name, metric_name, value, unit, source_file FROM spliced
