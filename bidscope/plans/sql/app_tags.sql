-- App tags through the tag-mode dictionary.
SELECT b.sessionid, CASE WHEN coalesce(regexp_matches(b.appname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'APP' || b.appname WHEN d.appid IS NOT NULL THEN d.name ELSE b.appid END AS tag, CAST(1 AS BIGINT) AS weight
FROM bid_events b LEFT JOIN (
    SELECT f[5] AS appid, max(f[2]) AS name
    FROM (SELECT string_split(value, chr(9)) AS f FROM app_dict_lines)
    WHERE len(f) = 5
    GROUP BY f[5]
  ) d ON b.appid = d.appid
WHERE coalesce(regexp_matches(b.appname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) OR coalesce(regexp_matches(b.appid, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
