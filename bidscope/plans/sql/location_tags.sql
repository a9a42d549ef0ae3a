-- Province and city tags.
SELECT sessionid, provincename AS tag, CAST(1 AS BIGINT) AS weight FROM bid_events WHERE coalesce(regexp_matches(provincename, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
UNION ALL SELECT sessionid, cityname, 1 FROM bid_events WHERE coalesce(regexp_matches(cityname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
