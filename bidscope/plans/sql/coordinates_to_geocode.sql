-- Coordinate pairs inside the tight box without a fetched response.
WITH parsed AS (SELECT long, lat, CASE WHEN regexp_full_match(long, '[\x{00}-\x{20}]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)|(0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))[\x{00}-\x{20}]*') THEN CASE WHEN regexp_matches(long, '0[xX]') THEN (CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*-') THEN -1.0 ELSE 1.0 END) * CAST(TRY_CAST('0x' || replace(regexp_extract(long, '0[xX]([0-9a-fA-F]*\.?[0-9a-fA-F]*)[pP]', 1), '.', '') AS HUGEINT) AS DOUBLE) * pow(2.0, TRY_CAST(regexp_extract(long, '[pP]([+-]?[0-9]+)', 1) AS INTEGER) - 4 * length(regexp_extract(long, '0[xX][0-9a-fA-F]*\.([0-9a-fA-F]*)[pP]', 1))) ELSE TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END END AS x, CASE WHEN regexp_full_match(lat, '[\x{00}-\x{20}]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)|(0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))[\x{00}-\x{20}]*') THEN CASE WHEN regexp_matches(lat, '0[xX]') THEN (CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*-') THEN -1.0 ELSE 1.0 END) * CAST(TRY_CAST('0x' || replace(regexp_extract(lat, '0[xX]([0-9a-fA-F]*\.?[0-9a-fA-F]*)[pP]', 1), '.', '') AS HUGEINT) AS DOUBLE) * pow(2.0, TRY_CAST(regexp_extract(lat, '[pP]([+-]?[0-9]+)', 1) AS INTEGER) - 4 * length(regexp_extract(lat, '0[xX][0-9a-fA-F]*\.([0-9a-fA-F]*)[pP]', 1))) ELSE TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END END AS y FROM bid_events)
SELECT DISTINCT long, lat FROM parsed p WHERE x BETWEEN 73.66 AND 135.05 AND y BETWEEN 3.86 AND 53.55
  AND NOT EXISTS (SELECT 1 FROM geo_responses g WHERE g.long = p.long AND g.lat = p.lat)
