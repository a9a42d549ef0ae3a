-- All tags of identified events, business-area tags included.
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
    CASE WHEN coalesce(regexp_matches(androididsha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'AODS:' || androididsha1 END], lambda x: x IS NOT NULL) AS ids FROM bid_events WHERE imei <> '' OR mac <> '' OR idfa <> '' OR openudid <> '' OR androidid <> '' OR imeimd5 <> '' OR macmd5 <> '' OR idfamd5 <> '' OR openudidmd5 <> '' OR androididmd5 <> '' OR imeisha1 <> '' OR macsha1 <> '' OR idfasha1 <> '' OR openudidsha1 <> '' OR androididsha1 <> ''),
parsed AS (SELECT *, CASE WHEN regexp_full_match(long, '[\x{00}-\x{20}]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)|(0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))[\x{00}-\x{20}]*') THEN CASE WHEN regexp_matches(long, '0[xX]') THEN (CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*-') THEN -1.0 ELSE 1.0 END) * CAST(TRY_CAST('0x' || replace(regexp_extract(long, '0[xX]([0-9a-fA-F]*\.?[0-9a-fA-F]*)[pP]', 1), '.', '') AS HUGEINT) AS DOUBLE) * pow(2.0, TRY_CAST(regexp_extract(long, '[pP]([+-]?[0-9]+)', 1) AS INTEGER) - 4 * length(regexp_extract(long, '0[xX][0-9a-fA-F]*\.([0-9a-fA-F]*)[pP]', 1))) ELSE TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END END AS x, CASE WHEN regexp_full_match(lat, '[\x{00}-\x{20}]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)|(0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))[\x{00}-\x{20}]*') THEN CASE WHEN regexp_matches(lat, '0[xX]') THEN (CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*-') THEN -1.0 ELSE 1.0 END) * CAST(TRY_CAST('0x' || replace(regexp_extract(lat, '0[xX]([0-9a-fA-F]*\.?[0-9a-fA-F]*)[pP]', 1), '.', '') AS HUGEINT) AS DOUBLE) * pow(2.0, TRY_CAST(regexp_extract(lat, '[pP]([+-]?[0-9]+)', 1) AS INTEGER) - 4 * length(regexp_extract(lat, '0[xX][0-9a-fA-F]*\.([0-9a-fA-F]*)[pP]', 1))) ELSE TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END END AS y FROM ident),
world AS (SELECT *, least(greatest(CAST(floor((x - (-180.0)) / 0.00034332275390625) AS BIGINT), 0), 1048575) AS ex, least(greatest(CAST(floor((y - (-90.0)) / 0.000171661376953125) AS BIGINT), 0), 1048575) AS ey
  FROM parsed WHERE x BETWEEN -180 AND 180 AND y BETWEEN -90 AND 90),
fixed AS (SELECT *, CASE WHEN ex > 0 AND x < (-180.0) + ex * 0.00034332275390625 THEN ex - 1 WHEN ex < 1048575 AND x >= (-180.0) + (ex + 1) * 0.00034332275390625 THEN ex + 1 ELSE ex END AS ix, CASE WHEN ey > 0 AND y < (-90.0) + ey * 0.000171661376953125 THEN ey - 1 WHEN ey < 1048575 AND y >= (-90.0) + (ey + 1) * 0.000171661376953125 THEN ey + 1 ELSE ey END AS iy FROM world),
coded AS (SELECT *, (((ix >> 19) & 1) << 39) | (((iy >> 19) & 1) << 38) | (((ix >> 18) & 1) << 37) | (((iy >> 18) & 1) << 36) | (((ix >> 17) & 1) << 35) | (((iy >> 17) & 1) << 34) | (((ix >> 16) & 1) << 33) | (((iy >> 16) & 1) << 32) | (((ix >> 15) & 1) << 31) | (((iy >> 15) & 1) << 30) | (((ix >> 14) & 1) << 29) | (((iy >> 14) & 1) << 28) | (((ix >> 13) & 1) << 27) | (((iy >> 13) & 1) << 26) | (((ix >> 12) & 1) << 25) | (((iy >> 12) & 1) << 24) | (((ix >> 11) & 1) << 23) | (((iy >> 11) & 1) << 22) | (((ix >> 10) & 1) << 21) | (((iy >> 10) & 1) << 20) | (((ix >> 9) & 1) << 19) | (((iy >> 9) & 1) << 18) | (((ix >> 8) & 1) << 17) | (((iy >> 8) & 1) << 16) | (((ix >> 7) & 1) << 15) | (((iy >> 7) & 1) << 14) | (((ix >> 6) & 1) << 13) | (((iy >> 6) & 1) << 12) | (((ix >> 5) & 1) << 11) | (((iy >> 5) & 1) << 10) | (((ix >> 4) & 1) << 9) | (((iy >> 4) & 1) << 8) | (((ix >> 3) & 1) << 7) | (((iy >> 3) & 1) << 6) | (((ix >> 2) & 1) << 5) | (((iy >> 2) & 1) << 4) | (((ix >> 1) & 1) << 3) | (((iy >> 1) & 1) << 2) | (((ix >> 0) & 1) << 1) | (((iy >> 0) & 1) << 0) AS code FROM fixed),
celled AS (SELECT * EXCLUDE (ex, ey, ix, iy, code), concat(substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 35) & 31) + 1 AS INTEGER), 1), substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 30) & 31) + 1 AS INTEGER), 1), substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 25) & 31) + 1 AS INTEGER), 1), substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 20) & 31) + 1 AS INTEGER), 1), substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 15) & 31) + 1 AS INTEGER), 1), substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 10) & 31) + 1 AS INTEGER), 1), substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 5) & 31) + 1 AS INTEGER), 1), substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 0) & 31) + 1 AS INTEGER), 1)) AS geohash FROM coded),
business_rows AS (
  SELECT sessionid, piece AS tag, CAST(1 AS BIGINT) AS weight
  FROM (SELECT c.sessionid, unnest(string_split(a.business, ';')) AS piece
        FROM celled c JOIN area_store a ON a.geohash = c.geohash WHERE x BETWEEN 73.66 AND 135.05 AND y BETWEEN 3.86 AND 53.55)
  WHERE piece <> ''
)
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
UNION ALL
SELECT sessionid, tag, weight FROM business_rows
