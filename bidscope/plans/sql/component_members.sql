-- Sorted member ids of each component.
WITH RECURSIVE ident AS MATERIALIZED (
  SELECT * REPLACE (CAST(row_number() OVER () AS VARCHAR) AS sessionid), sessionid AS orig_sessionid,
    list_filter([CASE WHEN coalesce(regexp_matches(imei, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IM:' || imei END,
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
    CASE WHEN coalesce(regexp_matches(androididsha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'AODS:' || androididsha1 END], lambda x: x IS NOT NULL) AS ids
  FROM bid_events WHERE imei <> '' OR mac <> '' OR idfa <> '' OR openudid <> '' OR androidid <> '' OR imeimd5 <> '' OR macmd5 <> '' OR idfamd5 <> '' OR openudidmd5 <> '' OR androididmd5 <> '' OR imeisha1 <> '' OR macsha1 <> '' OR idfasha1 <> '' OR openudidsha1 <> '' OR androididsha1 <> ''
),
pairs AS (SELECT DISTINCT ids[1] AS src, unnest(ids) AS dst FROM ident WHERE len(ids) > 0),
links AS (SELECT src AS a, dst AS b FROM pairs UNION SELECT dst, src FROM pairs),
reach(id, comp) AS (
  SELECT DISTINCT dst, dst FROM pairs
  UNION
  SELECT l.b, r.comp FROM reach r JOIN links l ON r.id = l.a WHERE r.comp < l.b
),
components AS (SELECT id, min(comp) AS component FROM reach GROUP BY id)
SELECT component, list(id ORDER BY id) AS members, count(*) AS size FROM components GROUP BY component
