-- Slot type, slot name and channel tags.
SELECT sessionid, 'LC' || CASE WHEN adspacetype < 10 THEN '0' ELSE '' END || CAST(adspacetype AS VARCHAR) AS tag, CAST(1 AS BIGINT) AS weight FROM bid_events
UNION ALL SELECT sessionid, 'LN' || adspacetypename, 1 FROM bid_events WHERE coalesce(regexp_matches(adspacetypename, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
UNION ALL SELECT sessionid, 'CN' || CAST(adplatformproviderid AS VARCHAR), 1 FROM bid_events
