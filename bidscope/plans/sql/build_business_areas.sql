-- One entry per cell: the greatest (longitude, latitude, fetch time, text) wins.
WITH bodies AS (
  SELECT long, lat, fetched_at,
    CASE WHEN starts_with(body, '{') THEN replace(body, 'renderReverse&&renderReverse(', '')
         ELSE substr(replace(body, 'renderReverse&&renderReverse(', ''), 1, greatest(length(replace(body, 'renderReverse&&renderReverse(', '')) - 1, 0)) END AS doc
  FROM geo_responses
),
ok AS (
  SELECT long, lat, fetched_at, doc FROM bodies
  WHERE CASE WHEN json_valid(doc) AND json_type(doc) = 'OBJECT' THEN
    coalesce(json_type(doc, '$.status') IN ('UBIGINT', 'BIGINT') AND CAST(json_extract(doc, '$.status') AS BIGINT) = 0
             AND json_type(doc, '$.result') = 'OBJECT', false)
    ELSE false END
),
found AS (
  SELECT long, lat, fetched_at,
    CASE WHEN replace(coalesce(json_extract_string(doc, '$.result.business'), ''), ',', ';') <> ''
         THEN replace(json_extract_string(doc, '$.result.business'), ',', ';')
         ELSE array_to_string(list_sort(list_distinct(list_filter(
              coalesce(json_extract_string(doc, '$.result.pois[*].tag'), []), lambda t: t IS NOT NULL AND t <> ''))), ';')
    END AS business
  FROM ok
),
entries AS (
  SELECT f.long, f.lat, f.fetched_at, f.business
  FROM (SELECT DISTINCT long, lat FROM (SELECT long, lat, CASE WHEN regexp_full_match(long, '[\x{00}-\x{20}]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)|(0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))[\x{00}-\x{20}]*') THEN CASE WHEN regexp_matches(long, '0[xX]') THEN (CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*-') THEN -1.0 ELSE 1.0 END) * CAST(TRY_CAST('0x' || replace(regexp_extract(long, '0[xX]([0-9a-fA-F]*\.?[0-9a-fA-F]*)[pP]', 1), '.', '') AS HUGEINT) AS DOUBLE) * pow(2.0, TRY_CAST(regexp_extract(long, '[pP]([+-]?[0-9]+)', 1) AS INTEGER) - 4 * length(regexp_extract(long, '0[xX][0-9a-fA-F]*\.([0-9a-fA-F]*)[pP]', 1))) ELSE TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END END AS x, CASE WHEN regexp_full_match(lat, '[\x{00}-\x{20}]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)|(0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))[\x{00}-\x{20}]*') THEN CASE WHEN regexp_matches(lat, '0[xX]') THEN (CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*-') THEN -1.0 ELSE 1.0 END) * CAST(TRY_CAST('0x' || replace(regexp_extract(lat, '0[xX]([0-9a-fA-F]*\.?[0-9a-fA-F]*)[pP]', 1), '.', '') AS HUGEINT) AS DOUBLE) * pow(2.0, TRY_CAST(regexp_extract(lat, '[pP]([+-]?[0-9]+)', 1) AS INTEGER) - 4 * length(regexp_extract(lat, '0[xX][0-9a-fA-F]*\.([0-9a-fA-F]*)[pP]', 1))) ELSE TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END END AS y FROM bid_events) WHERE x BETWEEN 73.66 AND 135.05 AND y BETWEEN 3.86 AND 53.55) c
  JOIN found f ON f.long = c.long AND f.lat = c.lat
  WHERE coalesce(regexp_matches(f.business, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
),
parsed AS (SELECT *, CASE WHEN regexp_full_match(long, '[\x{00}-\x{20}]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)|(0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))[\x{00}-\x{20}]*') THEN CASE WHEN regexp_matches(long, '0[xX]') THEN (CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*-') THEN -1.0 ELSE 1.0 END) * CAST(TRY_CAST('0x' || replace(regexp_extract(long, '0[xX]([0-9a-fA-F]*\.?[0-9a-fA-F]*)[pP]', 1), '.', '') AS HUGEINT) AS DOUBLE) * pow(2.0, TRY_CAST(regexp_extract(long, '[pP]([+-]?[0-9]+)', 1) AS INTEGER) - 4 * length(regexp_extract(long, '0[xX][0-9a-fA-F]*\.([0-9a-fA-F]*)[pP]', 1))) ELSE TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END END AS x, CASE WHEN regexp_full_match(lat, '[\x{00}-\x{20}]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)|(0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))[\x{00}-\x{20}]*') THEN CASE WHEN regexp_matches(lat, '0[xX]') THEN (CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*-') THEN -1.0 ELSE 1.0 END) * CAST(TRY_CAST('0x' || replace(regexp_extract(lat, '0[xX]([0-9a-fA-F]*\.?[0-9a-fA-F]*)[pP]', 1), '.', '') AS HUGEINT) AS DOUBLE) * pow(2.0, TRY_CAST(regexp_extract(lat, '[pP]([+-]?[0-9]+)', 1) AS INTEGER) - 4 * length(regexp_extract(lat, '0[xX][0-9a-fA-F]*\.([0-9a-fA-F]*)[pP]', 1))) ELSE TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END END AS y FROM entries),
world AS (SELECT *, least(greatest(CAST(floor((x - (-180.0)) / 0.00034332275390625) AS BIGINT), 0), 1048575) AS ex, least(greatest(CAST(floor((y - (-90.0)) / 0.000171661376953125) AS BIGINT), 0), 1048575) AS ey
  FROM parsed WHERE x BETWEEN -180 AND 180 AND y BETWEEN -90 AND 90),
fixed AS (SELECT *, CASE WHEN ex > 0 AND x < (-180.0) + ex * 0.00034332275390625 THEN ex - 1 WHEN ex < 1048575 AND x >= (-180.0) + (ex + 1) * 0.00034332275390625 THEN ex + 1 ELSE ex END AS ix, CASE WHEN ey > 0 AND y < (-90.0) + ey * 0.000171661376953125 THEN ey - 1 WHEN ey < 1048575 AND y >= (-90.0) + (ey + 1) * 0.000171661376953125 THEN ey + 1 ELSE ey END AS iy FROM world),
coded AS (SELECT *, (((ix >> 19) & 1) << 39) | (((iy >> 19) & 1) << 38) | (((ix >> 18) & 1) << 37) | (((iy >> 18) & 1) << 36) | (((ix >> 17) & 1) << 35) | (((iy >> 17) & 1) << 34) | (((ix >> 16) & 1) << 33) | (((iy >> 16) & 1) << 32) | (((ix >> 15) & 1) << 31) | (((iy >> 15) & 1) << 30) | (((ix >> 14) & 1) << 29) | (((iy >> 14) & 1) << 28) | (((ix >> 13) & 1) << 27) | (((iy >> 13) & 1) << 26) | (((ix >> 12) & 1) << 25) | (((iy >> 12) & 1) << 24) | (((ix >> 11) & 1) << 23) | (((iy >> 11) & 1) << 22) | (((ix >> 10) & 1) << 21) | (((iy >> 10) & 1) << 20) | (((ix >> 9) & 1) << 19) | (((iy >> 9) & 1) << 18) | (((ix >> 8) & 1) << 17) | (((iy >> 8) & 1) << 16) | (((ix >> 7) & 1) << 15) | (((iy >> 7) & 1) << 14) | (((ix >> 6) & 1) << 13) | (((iy >> 6) & 1) << 12) | (((ix >> 5) & 1) << 11) | (((iy >> 5) & 1) << 10) | (((ix >> 4) & 1) << 9) | (((iy >> 4) & 1) << 8) | (((ix >> 3) & 1) << 7) | (((iy >> 3) & 1) << 6) | (((ix >> 2) & 1) << 5) | (((iy >> 2) & 1) << 4) | (((ix >> 1) & 1) << 3) | (((iy >> 1) & 1) << 2) | (((ix >> 0) & 1) << 1) | (((iy >> 0) & 1) << 0) AS code FROM fixed),
celled AS (SELECT * EXCLUDE (ex, ey, ix, iy, code), concat(substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 35) & 31) + 1 AS INTEGER), 1), substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 30) & 31) + 1 AS INTEGER), 1), substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 25) & 31) + 1 AS INTEGER), 1), substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 20) & 31) + 1 AS INTEGER), 1), substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 15) & 31) + 1 AS INTEGER), 1), substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 10) & 31) + 1 AS INTEGER), 1), substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 5) & 31) + 1 AS INTEGER), 1), substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 0) & 31) + 1 AS INTEGER), 1)) AS geohash FROM coded),
built AS (
  SELECT geohash, arg_max(business, struct_pack(a := x, b := y, c := fetched_at, d := business)) AS business
  FROM celled GROUP BY geohash
)
SELECT geohash, business FROM built
