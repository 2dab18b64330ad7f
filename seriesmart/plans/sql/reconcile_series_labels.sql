-- Lookup labels against the header line of each export.
WITH elements AS (
    SELECT export_id, geo, unnest(range(1, len(header))) AS slot, header FROM trend_groups
),
stripped AS (
    SELECT export_id, geo, slot, trim(replace(header[slot + 1], chr(12288), ' ')) AS label FROM elements
),
named AS (
    SELECT export_id, slot::INT AS slot,
           CASE WHEN ends_with(label, ': ' || geo) THEN left(label, length(label) - length(geo) - 2)
                WHEN ends_with(label, ': (' || geo || ')') THEN left(label, length(label) - length(geo) - 4) ELSE label END AS header_label
    FROM stripped WHERE label IS NOT NULL
)
SELECT coalesce(n.export_id, s.export_id) AS export_id, coalesce(n.slot, s.slot) AS slot, n.header_label, s.keyword,
       CASE WHEN s.export_id IS NULL THEN 'unlabelled' WHEN n.export_id IS NULL THEN 'no_header'
            WHEN n.header_label = s.keyword THEN 'same' ELSE 'differs' END AS status
FROM named n FULL JOIN trend_slots s ON s.export_id = n.export_id AND s.slot = n.slot
