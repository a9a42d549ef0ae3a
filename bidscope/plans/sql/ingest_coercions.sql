-- Numeric fields of kept lines whose text is not a valid number.
WITH kept AS (
  SELECT value, string_split(value, ',') AS f FROM raw_log_lines WHERE (len(string_split(value, ',')) >= 85 AND NOT (value = repeat(',', 84)))
)
SELECT f[1] AS sessionid, 'advertisersid' AS field, f[2] AS raw FROM kept WHERE NOT (regexp_full_match(f[2], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[2] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false))
UNION ALL
SELECT f[1] AS sessionid, 'adorderid' AS field, f[3] AS raw FROM kept WHERE NOT (regexp_full_match(f[3], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[3] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false))
UNION ALL
SELECT f[1] AS sessionid, 'adcreativeid' AS field, f[4] AS raw FROM kept WHERE NOT (regexp_full_match(f[4], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[4] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false))
UNION ALL
SELECT f[1] AS sessionid, 'adplatformproviderid' AS field, f[5] AS raw FROM kept WHERE NOT (regexp_full_match(f[5], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[5] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false))
UNION ALL
SELECT f[1] AS sessionid, 'putinmodeltype' AS field, f[8] AS raw FROM kept WHERE NOT (regexp_full_match(f[8], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[8] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false))
UNION ALL
SELECT f[1] AS sessionid, 'requestmode' AS field, f[9] AS raw FROM kept WHERE NOT (regexp_full_match(f[9], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[9] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false))
UNION ALL
SELECT f[1] AS sessionid, 'adprice' AS field, f[10] AS raw FROM kept WHERE (CASE WHEN regexp_full_match(f[10], '[\x{00}-\x{20}]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)|(0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))[\x{00}-\x{20}]*') THEN CASE WHEN regexp_matches(f[10], '0[xX]') THEN (CASE WHEN regexp_matches(f[10], '^[\x{00}-\x{20}]*-') THEN -1.0 ELSE 1.0 END) * CAST(TRY_CAST('0x' || replace(regexp_extract(f[10], '0[xX]([0-9a-fA-F]*\.?[0-9a-fA-F]*)[pP]', 1), '.', '') AS HUGEINT) AS DOUBLE) * pow(2.0, TRY_CAST(regexp_extract(f[10], '[pP]([+-]?[0-9]+)', 1) AS INTEGER) - 4 * length(regexp_extract(f[10], '0[xX][0-9a-fA-F]*\.([0-9a-fA-F]*)[pP]', 1))) ELSE TRY_CAST(regexp_replace(regexp_replace(f[10], '^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END END) IS NULL
UNION ALL
SELECT f[1] AS sessionid, 'adppprice' AS field, f[11] AS raw FROM kept WHERE (CASE WHEN regexp_full_match(f[11], '[\x{00}-\x{20}]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)|(0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))[\x{00}-\x{20}]*') THEN CASE WHEN regexp_matches(f[11], '0[xX]') THEN (CASE WHEN regexp_matches(f[11], '^[\x{00}-\x{20}]*-') THEN -1.0 ELSE 1.0 END) * CAST(TRY_CAST('0x' || replace(regexp_extract(f[11], '0[xX]([0-9a-fA-F]*\.?[0-9a-fA-F]*)[pP]', 1), '.', '') AS HUGEINT) AS DOUBLE) * pow(2.0, TRY_CAST(regexp_extract(f[11], '[pP]([+-]?[0-9]+)', 1) AS INTEGER) - 4 * length(regexp_extract(f[11], '0[xX][0-9a-fA-F]*\.([0-9a-fA-F]*)[pP]', 1))) ELSE TRY_CAST(regexp_replace(regexp_replace(f[11], '^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END END) IS NULL
UNION ALL
SELECT f[1] AS sessionid, 'client' AS field, f[18] AS raw FROM kept WHERE NOT (regexp_full_match(f[18], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[18] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false))
UNION ALL
SELECT f[1] AS sessionid, 'pw' AS field, f[21] AS raw FROM kept WHERE NOT (regexp_full_match(f[21], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[21] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false))
UNION ALL
SELECT f[1] AS sessionid, 'ph' AS field, f[22] AS raw FROM kept WHERE NOT (regexp_full_match(f[22], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[22] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false))
UNION ALL
SELECT f[1] AS sessionid, 'ispid' AS field, f[27] AS raw FROM kept WHERE NOT (regexp_full_match(f[27], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[27] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false))
UNION ALL
SELECT f[1] AS sessionid, 'networkmannerid' AS field, f[29] AS raw FROM kept WHERE NOT (regexp_full_match(f[29], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[29] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false))
UNION ALL
SELECT f[1] AS sessionid, 'iseffective' AS field, f[31] AS raw FROM kept WHERE NOT (regexp_full_match(f[31], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[31] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false))
UNION ALL
SELECT f[1] AS sessionid, 'isbilling' AS field, f[32] AS raw FROM kept WHERE NOT (regexp_full_match(f[32], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[32] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false))
UNION ALL
SELECT f[1] AS sessionid, 'adspacetype' AS field, f[33] AS raw FROM kept WHERE NOT (regexp_full_match(f[33], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[33] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false))
UNION ALL
SELECT f[1] AS sessionid, 'devicetype' AS field, f[35] AS raw FROM kept WHERE NOT (regexp_full_match(f[35], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[35] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false))
UNION ALL
SELECT f[1] AS sessionid, 'processnode' AS field, f[36] AS raw FROM kept WHERE NOT (regexp_full_match(f[36], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[36] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false))
UNION ALL
SELECT f[1] AS sessionid, 'apptype' AS field, f[37] AS raw FROM kept WHERE NOT (regexp_full_match(f[37], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[37] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false))
UNION ALL
SELECT f[1] AS sessionid, 'paymode' AS field, f[39] AS raw FROM kept WHERE NOT (regexp_full_match(f[39], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[39] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false))
UNION ALL
SELECT f[1] AS sessionid, 'isbid' AS field, f[40] AS raw FROM kept WHERE NOT (regexp_full_match(f[40], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[40] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false))
UNION ALL
SELECT f[1] AS sessionid, 'bidprice' AS field, f[41] AS raw FROM kept WHERE (CASE WHEN regexp_full_match(f[41], '[\x{00}-\x{20}]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)|(0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))[\x{00}-\x{20}]*') THEN CASE WHEN regexp_matches(f[41], '0[xX]') THEN (CASE WHEN regexp_matches(f[41], '^[\x{00}-\x{20}]*-') THEN -1.0 ELSE 1.0 END) * CAST(TRY_CAST('0x' || replace(regexp_extract(f[41], '0[xX]([0-9a-fA-F]*\.?[0-9a-fA-F]*)[pP]', 1), '.', '') AS HUGEINT) AS DOUBLE) * pow(2.0, TRY_CAST(regexp_extract(f[41], '[pP]([+-]?[0-9]+)', 1) AS INTEGER) - 4 * length(regexp_extract(f[41], '0[xX][0-9a-fA-F]*\.([0-9a-fA-F]*)[pP]', 1))) ELSE TRY_CAST(regexp_replace(regexp_replace(f[41], '^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END END) IS NULL
UNION ALL
SELECT f[1] AS sessionid, 'winprice' AS field, f[42] AS raw FROM kept WHERE (CASE WHEN regexp_full_match(f[42], '[\x{00}-\x{20}]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)|(0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))[\x{00}-\x{20}]*') THEN CASE WHEN regexp_matches(f[42], '0[xX]') THEN (CASE WHEN regexp_matches(f[42], '^[\x{00}-\x{20}]*-') THEN -1.0 ELSE 1.0 END) * CAST(TRY_CAST('0x' || replace(regexp_extract(f[42], '0[xX]([0-9a-fA-F]*\.?[0-9a-fA-F]*)[pP]', 1), '.', '') AS HUGEINT) AS DOUBLE) * pow(2.0, TRY_CAST(regexp_extract(f[42], '[pP]([+-]?[0-9]+)', 1) AS INTEGER) - 4 * length(regexp_extract(f[42], '0[xX][0-9a-fA-F]*\.([0-9a-fA-F]*)[pP]', 1))) ELSE TRY_CAST(regexp_replace(regexp_replace(f[42], '^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END END) IS NULL
UNION ALL
SELECT f[1] AS sessionid, 'iswin' AS field, f[43] AS raw FROM kept WHERE NOT (regexp_full_match(f[43], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[43] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false))
UNION ALL
SELECT f[1] AS sessionid, 'rate' AS field, f[45] AS raw FROM kept WHERE (CASE WHEN regexp_full_match(f[45], '[\x{00}-\x{20}]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)|(0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))[\x{00}-\x{20}]*') THEN CASE WHEN regexp_matches(f[45], '0[xX]') THEN (CASE WHEN regexp_matches(f[45], '^[\x{00}-\x{20}]*-') THEN -1.0 ELSE 1.0 END) * CAST(TRY_CAST('0x' || replace(regexp_extract(f[45], '0[xX]([0-9a-fA-F]*\.?[0-9a-fA-F]*)[pP]', 1), '.', '') AS HUGEINT) AS DOUBLE) * pow(2.0, TRY_CAST(regexp_extract(f[45], '[pP]([+-]?[0-9]+)', 1) AS INTEGER) - 4 * length(regexp_extract(f[45], '0[xX][0-9a-fA-F]*\.([0-9a-fA-F]*)[pP]', 1))) ELSE TRY_CAST(regexp_replace(regexp_replace(f[45], '^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END END) IS NULL
UNION ALL
SELECT f[1] AS sessionid, 'cnywinprice' AS field, f[46] AS raw FROM kept WHERE (CASE WHEN regexp_full_match(f[46], '[\x{00}-\x{20}]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)|(0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))[\x{00}-\x{20}]*') THEN CASE WHEN regexp_matches(f[46], '0[xX]') THEN (CASE WHEN regexp_matches(f[46], '^[\x{00}-\x{20}]*-') THEN -1.0 ELSE 1.0 END) * CAST(TRY_CAST('0x' || replace(regexp_extract(f[46], '0[xX]([0-9a-fA-F]*\.?[0-9a-fA-F]*)[pP]', 1), '.', '') AS HUGEINT) AS DOUBLE) * pow(2.0, TRY_CAST(regexp_extract(f[46], '[pP]([+-]?[0-9]+)', 1) AS INTEGER) - 4 * length(regexp_extract(f[46], '0[xX][0-9a-fA-F]*\.([0-9a-fA-F]*)[pP]', 1))) ELSE TRY_CAST(regexp_replace(regexp_replace(f[46], '^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END END) IS NULL
UNION ALL
SELECT f[1] AS sessionid, 'isqualityapp' AS field, f[58] AS raw FROM kept WHERE NOT (regexp_full_match(f[58], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[58] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false))
UNION ALL
SELECT f[1] AS sessionid, 'bidfloor' AS field, f[59] AS raw FROM kept WHERE (CASE WHEN regexp_full_match(f[59], '[\x{00}-\x{20}]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)|(0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))[\x{00}-\x{20}]*') THEN CASE WHEN regexp_matches(f[59], '0[xX]') THEN (CASE WHEN regexp_matches(f[59], '^[\x{00}-\x{20}]*-') THEN -1.0 ELSE 1.0 END) * CAST(TRY_CAST('0x' || replace(regexp_extract(f[59], '0[xX]([0-9a-fA-F]*\.?[0-9a-fA-F]*)[pP]', 1), '.', '') AS HUGEINT) AS DOUBLE) * pow(2.0, TRY_CAST(regexp_extract(f[59], '[pP]([+-]?[0-9]+)', 1) AS INTEGER) - 4 * length(regexp_extract(f[59], '0[xX][0-9a-fA-F]*\.([0-9a-fA-F]*)[pP]', 1))) ELSE TRY_CAST(regexp_replace(regexp_replace(f[59], '^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END END) IS NULL
UNION ALL
SELECT f[1] AS sessionid, 'aw' AS field, f[60] AS raw FROM kept WHERE NOT (regexp_full_match(f[60], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[60] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false))
UNION ALL
SELECT f[1] AS sessionid, 'ah' AS field, f[61] AS raw FROM kept WHERE NOT (regexp_full_match(f[61], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[61] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false))
UNION ALL
SELECT f[1] AS sessionid, 'iptype' AS field, f[74] AS raw FROM kept WHERE NOT (regexp_full_match(f[74], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[74] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false))
UNION ALL
SELECT f[1] AS sessionid, 'initbidprice' AS field, f[75] AS raw FROM kept WHERE (CASE WHEN regexp_full_match(f[75], '[\x{00}-\x{20}]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)|(0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))[\x{00}-\x{20}]*') THEN CASE WHEN regexp_matches(f[75], '0[xX]') THEN (CASE WHEN regexp_matches(f[75], '^[\x{00}-\x{20}]*-') THEN -1.0 ELSE 1.0 END) * CAST(TRY_CAST('0x' || replace(regexp_extract(f[75], '0[xX]([0-9a-fA-F]*\.?[0-9a-fA-F]*)[pP]', 1), '.', '') AS HUGEINT) AS DOUBLE) * pow(2.0, TRY_CAST(regexp_extract(f[75], '[pP]([+-]?[0-9]+)', 1) AS INTEGER) - 4 * length(regexp_extract(f[75], '0[xX][0-9a-fA-F]*\.([0-9a-fA-F]*)[pP]', 1))) ELSE TRY_CAST(regexp_replace(regexp_replace(f[75], '^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END END) IS NULL
UNION ALL
SELECT f[1] AS sessionid, 'adpayment' AS field, f[76] AS raw FROM kept WHERE (CASE WHEN regexp_full_match(f[76], '[\x{00}-\x{20}]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)|(0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))[\x{00}-\x{20}]*') THEN CASE WHEN regexp_matches(f[76], '0[xX]') THEN (CASE WHEN regexp_matches(f[76], '^[\x{00}-\x{20}]*-') THEN -1.0 ELSE 1.0 END) * CAST(TRY_CAST('0x' || replace(regexp_extract(f[76], '0[xX]([0-9a-fA-F]*\.?[0-9a-fA-F]*)[pP]', 1), '.', '') AS HUGEINT) AS DOUBLE) * pow(2.0, TRY_CAST(regexp_extract(f[76], '[pP]([+-]?[0-9]+)', 1) AS INTEGER) - 4 * length(regexp_extract(f[76], '0[xX][0-9a-fA-F]*\.([0-9a-fA-F]*)[pP]', 1))) ELSE TRY_CAST(regexp_replace(regexp_replace(f[76], '^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END END) IS NULL
UNION ALL
SELECT f[1] AS sessionid, 'agentrate' AS field, f[77] AS raw FROM kept WHERE (CASE WHEN regexp_full_match(f[77], '[\x{00}-\x{20}]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)|(0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))[\x{00}-\x{20}]*') THEN CASE WHEN regexp_matches(f[77], '0[xX]') THEN (CASE WHEN regexp_matches(f[77], '^[\x{00}-\x{20}]*-') THEN -1.0 ELSE 1.0 END) * CAST(TRY_CAST('0x' || replace(regexp_extract(f[77], '0[xX]([0-9a-fA-F]*\.?[0-9a-fA-F]*)[pP]', 1), '.', '') AS HUGEINT) AS DOUBLE) * pow(2.0, TRY_CAST(regexp_extract(f[77], '[pP]([+-]?[0-9]+)', 1) AS INTEGER) - 4 * length(regexp_extract(f[77], '0[xX][0-9a-fA-F]*\.([0-9a-fA-F]*)[pP]', 1))) ELSE TRY_CAST(regexp_replace(regexp_replace(f[77], '^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END END) IS NULL
UNION ALL
SELECT f[1] AS sessionid, 'lomarkrate' AS field, f[78] AS raw FROM kept WHERE (CASE WHEN regexp_full_match(f[78], '[\x{00}-\x{20}]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)|(0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))[\x{00}-\x{20}]*') THEN CASE WHEN regexp_matches(f[78], '0[xX]') THEN (CASE WHEN regexp_matches(f[78], '^[\x{00}-\x{20}]*-') THEN -1.0 ELSE 1.0 END) * CAST(TRY_CAST('0x' || replace(regexp_extract(f[78], '0[xX]([0-9a-fA-F]*\.?[0-9a-fA-F]*)[pP]', 1), '.', '') AS HUGEINT) AS DOUBLE) * pow(2.0, TRY_CAST(regexp_extract(f[78], '[pP]([+-]?[0-9]+)', 1) AS INTEGER) - 4 * length(regexp_extract(f[78], '0[xX][0-9a-fA-F]*\.([0-9a-fA-F]*)[pP]', 1))) ELSE TRY_CAST(regexp_replace(regexp_replace(f[78], '^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END END) IS NULL
UNION ALL
SELECT f[1] AS sessionid, 'adxrate' AS field, f[79] AS raw FROM kept WHERE (CASE WHEN regexp_full_match(f[79], '[\x{00}-\x{20}]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)|(0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))[\x{00}-\x{20}]*') THEN CASE WHEN regexp_matches(f[79], '0[xX]') THEN (CASE WHEN regexp_matches(f[79], '^[\x{00}-\x{20}]*-') THEN -1.0 ELSE 1.0 END) * CAST(TRY_CAST('0x' || replace(regexp_extract(f[79], '0[xX]([0-9a-fA-F]*\.?[0-9a-fA-F]*)[pP]', 1), '.', '') AS HUGEINT) AS DOUBLE) * pow(2.0, TRY_CAST(regexp_extract(f[79], '[pP]([+-]?[0-9]+)', 1) AS INTEGER) - 4 * length(regexp_extract(f[79], '0[xX][0-9a-fA-F]*\.([0-9a-fA-F]*)[pP]', 1))) ELSE TRY_CAST(regexp_replace(regexp_replace(f[79], '^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END END) IS NULL
UNION ALL
SELECT f[1] AS sessionid, 'mediatype' AS field, CASE WHEN value = repeat(',', 85) THEN ',' ELSE f[85] END AS raw FROM kept WHERE NOT (regexp_full_match(CASE WHEN value = repeat(',', 85) THEN ',' ELSE f[85] END, '[+-]?[0-9]+') AND coalesce(TRY_CAST(CASE WHEN value = repeat(',', 85) THEN ',' ELSE f[85] END AS BIGINT) BETWEEN -2147483648 AND 2147483647, false))
