-- Every lookup row with its group's family, role and anchor flag.
SELECT s.export_id, s.slot, s.keyword, s.keyword_type, g.family_id, g.role,
       coalesce(s.keyword = g.anchor_keyword AND s.keyword_type = 'role_name', false) AS is_anchor
FROM trend_slots s LEFT JOIN trend_groups g ON g.export_id = s.export_id
