-- Operating-system, network and carrier tags.
SELECT sessionid, CASE client WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002' WHEN 3 THEN 'D00010003' ELSE 'D00010004' END AS tag, CAST(1 AS BIGINT) AS weight FROM bid_events
UNION ALL SELECT sessionid, CASE networkmannerid WHEN 1 THEN 'D00020001' WHEN 2 THEN 'D00020002' WHEN 3 THEN 'D00020003' WHEN 4 THEN 'D00020004' ELSE 'D00020005' END, 1 FROM bid_events
UNION ALL SELECT sessionid, CASE WHEN ispname = '移动' THEN 'D00030001' WHEN ispname = '联通' THEN 'D00030002' WHEN ispname = '电信' THEN 'D00030003' ELSE 'D00030004' END, 1 FROM bid_events
