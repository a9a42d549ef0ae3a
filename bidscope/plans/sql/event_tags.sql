-- All profile tags of identified events, ids at weight 0.
WITH ident AS (SELECT *, list_filter([CASE WHEN coalesce(regexp_matches(imei, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IM:' || imei END,
    CASE WHEN coalesce(regexp_matches(mac, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'MC:' || mac END,
    CASE WHEN coalesce(regexp_matches(idfa, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ID:' || idfa END,
    CASE WHEN coalesce(regexp_matches(openudid, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'OD:' || openudid END,
    CASE WHEN coalesce(regexp_matches(androidid, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'AOD:' || androidid END,
    CASE WHEN coalesce(regexp_matches(imeimd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IMM:' || imeimd5 END,
    CASE WHEN coalesce(regexp_matches(macmd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'MCM:' || macmd5 END,
    CASE WHEN coalesce(regexp_matches(idfamd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IDM:' || idfamd5 END,
    CASE WHEN coalesce(regexp_matches(openudidmd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ODM:' || openudidmd5 END,
    CASE WHEN coalesce(regexp_matches(androididmd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'AODM:' || androididmd5 END,
    CASE WHEN coalesce(regexp_matches(imeisha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IMS:' || imeisha1 END,
    CASE WHEN coalesce(regexp_matches(macsha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'MCS:' || macsha1 END,
    CASE WHEN coalesce(regexp_matches(idfasha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IDS:' || idfasha1 END,
    CASE WHEN coalesce(regexp_matches(openudidsha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ODS:' || openudidsha1 END,
    CASE WHEN coalesce(regexp_matches(androididsha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'AODS:' || androididsha1 END], lambda x: x IS NOT NULL) AS ids FROM bid_events WHERE imei <> '' OR mac <> '' OR idfa <> '' OR openudid <> '' OR androidid <> '' OR imeimd5 <> '' OR macmd5 <> '' OR idfamd5 <> '' OR openudidmd5 <> '' OR androididmd5 <> '' OR imeisha1 <> '' OR macsha1 <> '' OR idfasha1 <> '' OR openudidsha1 <> '' OR androididsha1 <> '')
SELECT sessionid, 'LC' || CASE WHEN adspacetype < 10 THEN '0' ELSE '' END || CAST(adspacetype AS VARCHAR) AS tag, CAST(1 AS BIGINT) AS weight FROM ident
UNION ALL SELECT sessionid, 'LN' || adspacetypename, 1 FROM ident WHERE coalesce(regexp_matches(adspacetypename, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
UNION ALL SELECT sessionid, 'CN' || CAST(adplatformproviderid AS VARCHAR), 1 FROM ident
UNION ALL
SELECT sessionid, CASE client WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002' WHEN 3 THEN 'D00010003' ELSE 'D00010004' END AS tag, CAST(1 AS BIGINT) AS weight FROM ident
UNION ALL SELECT sessionid, CASE networkmannerid WHEN 1 THEN 'D00020001' WHEN 2 THEN 'D00020002' WHEN 3 THEN 'D00020003' WHEN 4 THEN 'D00020004' ELSE 'D00020005' END, 1 FROM ident
UNION ALL SELECT sessionid, CASE WHEN ispname = '移动' THEN 'D00030001' WHEN ispname = '联通' THEN 'D00030002' WHEN ispname = '电信' THEN 'D00030003' ELSE 'D00030004' END, 1 FROM ident
UNION ALL
SELECT sessionid, provincename AS tag, CAST(1 AS BIGINT) AS weight FROM ident WHERE coalesce(regexp_matches(provincename, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
UNION ALL SELECT sessionid, cityname, 1 FROM ident WHERE coalesce(regexp_matches(cityname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
UNION ALL
SELECT b.sessionid, CASE WHEN coalesce(regexp_matches(b.appname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'APP' || b.appname WHEN d.appid IS NOT NULL THEN d.name ELSE b.appid END AS tag, CAST(1 AS BIGINT) AS weight
FROM ident b LEFT JOIN (
    SELECT f[5] AS appid, max(f[2]) AS name
    FROM (SELECT string_split(value, chr(9)) AS f FROM app_dict_lines)
    WHERE len(f) = 5
    GROUP BY f[5]
  ) d ON b.appid = d.appid
WHERE coalesce(regexp_matches(b.appname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) OR coalesce(regexp_matches(b.appid, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
UNION ALL
SELECT sessionid, 'K' || w AS tag, CAST(1 AS BIGINT) AS weight
FROM (SELECT sessionid, unnest(string_split(keywords, '|')) AS w FROM ident)
WHERE (length(w) + length(regexp_replace(w, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 3 AND 8 AND w NOT IN (SELECT value FROM stopword_lines)
UNION ALL
SELECT sessionid, unnest(ids) AS tag, CAST(0 AS BIGINT) AS weight FROM ident
