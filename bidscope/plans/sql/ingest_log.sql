-- Raw lines split at every comma and typed; invalid numbers become 0.
WITH kept AS (
  SELECT value, string_split(value, ',') AS f FROM raw_log_lines WHERE (len(string_split(value, ',')) >= 85 AND NOT (value = repeat(',', 84)))
)
SELECT
  f[1] AS sessionid,
  CASE WHEN (regexp_full_match(f[2], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[2] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)) THEN CAST(f[2] AS INTEGER) ELSE 0 END AS advertisersid,
  CASE WHEN (regexp_full_match(f[3], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[3] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)) THEN CAST(f[3] AS INTEGER) ELSE 0 END AS adorderid,
  CASE WHEN (regexp_full_match(f[4], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[4] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)) THEN CAST(f[4] AS INTEGER) ELSE 0 END AS adcreativeid,
  CASE WHEN (regexp_full_match(f[5], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[5] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)) THEN CAST(f[5] AS INTEGER) ELSE 0 END AS adplatformproviderid,
  f[6] AS sdkversion,
  f[7] AS adplatformkey,
  CASE WHEN (regexp_full_match(f[8], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[8] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)) THEN CAST(f[8] AS INTEGER) ELSE 0 END AS putinmodeltype,
  CASE WHEN (regexp_full_match(f[9], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[9] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)) THEN CAST(f[9] AS INTEGER) ELSE 0 END AS requestmode,
  coalesce(CASE WHEN regexp_full_match(f[10], '[\x{00}-\x{20}]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)|(0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))[\x{00}-\x{20}]*') THEN CASE WHEN regexp_matches(f[10], '0[xX]') THEN (CASE WHEN regexp_matches(f[10], '^[\x{00}-\x{20}]*-') THEN -1.0 ELSE 1.0 END) * CAST(TRY_CAST('0x' || replace(regexp_extract(f[10], '0[xX]([0-9a-fA-F]*\.?[0-9a-fA-F]*)[pP]', 1), '.', '') AS HUGEINT) AS DOUBLE) * pow(2.0, TRY_CAST(regexp_extract(f[10], '[pP]([+-]?[0-9]+)', 1) AS INTEGER) - 4 * length(regexp_extract(f[10], '0[xX][0-9a-fA-F]*\.([0-9a-fA-F]*)[pP]', 1))) ELSE TRY_CAST(regexp_replace(regexp_replace(f[10], '^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END END, 0.0) AS adprice,
  coalesce(CASE WHEN regexp_full_match(f[11], '[\x{00}-\x{20}]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)|(0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))[\x{00}-\x{20}]*') THEN CASE WHEN regexp_matches(f[11], '0[xX]') THEN (CASE WHEN regexp_matches(f[11], '^[\x{00}-\x{20}]*-') THEN -1.0 ELSE 1.0 END) * CAST(TRY_CAST('0x' || replace(regexp_extract(f[11], '0[xX]([0-9a-fA-F]*\.?[0-9a-fA-F]*)[pP]', 1), '.', '') AS HUGEINT) AS DOUBLE) * pow(2.0, TRY_CAST(regexp_extract(f[11], '[pP]([+-]?[0-9]+)', 1) AS INTEGER) - 4 * length(regexp_extract(f[11], '0[xX][0-9a-fA-F]*\.([0-9a-fA-F]*)[pP]', 1))) ELSE TRY_CAST(regexp_replace(regexp_replace(f[11], '^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END END, 0.0) AS adppprice,
  f[12] AS requestdate,
  f[13] AS ip,
  f[14] AS appid,
  f[15] AS appname,
  f[16] AS uuid,
  f[17] AS device,
  CASE WHEN (regexp_full_match(f[18], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[18] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)) THEN CAST(f[18] AS INTEGER) ELSE 0 END AS client,
  f[19] AS osversion,
  f[20] AS density,
  CASE WHEN (regexp_full_match(f[21], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[21] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)) THEN CAST(f[21] AS INTEGER) ELSE 0 END AS pw,
  CASE WHEN (regexp_full_match(f[22], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[22] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)) THEN CAST(f[22] AS INTEGER) ELSE 0 END AS ph,
  f[23] AS long,
  f[24] AS lat,
  f[25] AS provincename,
  f[26] AS cityname,
  CASE WHEN (regexp_full_match(f[27], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[27] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)) THEN CAST(f[27] AS INTEGER) ELSE 0 END AS ispid,
  f[28] AS ispname,
  CASE WHEN (regexp_full_match(f[29], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[29] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)) THEN CAST(f[29] AS INTEGER) ELSE 0 END AS networkmannerid,
  f[30] AS networkmannername,
  CASE WHEN (regexp_full_match(f[31], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[31] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)) THEN CAST(f[31] AS INTEGER) ELSE 0 END AS iseffective,
  CASE WHEN (regexp_full_match(f[32], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[32] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)) THEN CAST(f[32] AS INTEGER) ELSE 0 END AS isbilling,
  CASE WHEN (regexp_full_match(f[33], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[33] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)) THEN CAST(f[33] AS INTEGER) ELSE 0 END AS adspacetype,
  f[34] AS adspacetypename,
  CASE WHEN (regexp_full_match(f[35], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[35] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)) THEN CAST(f[35] AS INTEGER) ELSE 0 END AS devicetype,
  CASE WHEN (regexp_full_match(f[36], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[36] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)) THEN CAST(f[36] AS INTEGER) ELSE 0 END AS processnode,
  CASE WHEN (regexp_full_match(f[37], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[37] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)) THEN CAST(f[37] AS INTEGER) ELSE 0 END AS apptype,
  f[38] AS district,
  CASE WHEN (regexp_full_match(f[39], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[39] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)) THEN CAST(f[39] AS INTEGER) ELSE 0 END AS paymode,
  CASE WHEN (regexp_full_match(f[40], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[40] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)) THEN CAST(f[40] AS INTEGER) ELSE 0 END AS isbid,
  coalesce(CASE WHEN regexp_full_match(f[41], '[\x{00}-\x{20}]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)|(0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))[\x{00}-\x{20}]*') THEN CASE WHEN regexp_matches(f[41], '0[xX]') THEN (CASE WHEN regexp_matches(f[41], '^[\x{00}-\x{20}]*-') THEN -1.0 ELSE 1.0 END) * CAST(TRY_CAST('0x' || replace(regexp_extract(f[41], '0[xX]([0-9a-fA-F]*\.?[0-9a-fA-F]*)[pP]', 1), '.', '') AS HUGEINT) AS DOUBLE) * pow(2.0, TRY_CAST(regexp_extract(f[41], '[pP]([+-]?[0-9]+)', 1) AS INTEGER) - 4 * length(regexp_extract(f[41], '0[xX][0-9a-fA-F]*\.([0-9a-fA-F]*)[pP]', 1))) ELSE TRY_CAST(regexp_replace(regexp_replace(f[41], '^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END END, 0.0) AS bidprice,
  coalesce(CASE WHEN regexp_full_match(f[42], '[\x{00}-\x{20}]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)|(0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))[\x{00}-\x{20}]*') THEN CASE WHEN regexp_matches(f[42], '0[xX]') THEN (CASE WHEN regexp_matches(f[42], '^[\x{00}-\x{20}]*-') THEN -1.0 ELSE 1.0 END) * CAST(TRY_CAST('0x' || replace(regexp_extract(f[42], '0[xX]([0-9a-fA-F]*\.?[0-9a-fA-F]*)[pP]', 1), '.', '') AS HUGEINT) AS DOUBLE) * pow(2.0, TRY_CAST(regexp_extract(f[42], '[pP]([+-]?[0-9]+)', 1) AS INTEGER) - 4 * length(regexp_extract(f[42], '0[xX][0-9a-fA-F]*\.([0-9a-fA-F]*)[pP]', 1))) ELSE TRY_CAST(regexp_replace(regexp_replace(f[42], '^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END END, 0.0) AS winprice,
  CASE WHEN (regexp_full_match(f[43], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[43] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)) THEN CAST(f[43] AS INTEGER) ELSE 0 END AS iswin,
  f[44] AS cur,
  coalesce(CASE WHEN regexp_full_match(f[45], '[\x{00}-\x{20}]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)|(0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))[\x{00}-\x{20}]*') THEN CASE WHEN regexp_matches(f[45], '0[xX]') THEN (CASE WHEN regexp_matches(f[45], '^[\x{00}-\x{20}]*-') THEN -1.0 ELSE 1.0 END) * CAST(TRY_CAST('0x' || replace(regexp_extract(f[45], '0[xX]([0-9a-fA-F]*\.?[0-9a-fA-F]*)[pP]', 1), '.', '') AS HUGEINT) AS DOUBLE) * pow(2.0, TRY_CAST(regexp_extract(f[45], '[pP]([+-]?[0-9]+)', 1) AS INTEGER) - 4 * length(regexp_extract(f[45], '0[xX][0-9a-fA-F]*\.([0-9a-fA-F]*)[pP]', 1))) ELSE TRY_CAST(regexp_replace(regexp_replace(f[45], '^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END END, 0.0) AS rate,
  coalesce(CASE WHEN regexp_full_match(f[46], '[\x{00}-\x{20}]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)|(0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))[\x{00}-\x{20}]*') THEN CASE WHEN regexp_matches(f[46], '0[xX]') THEN (CASE WHEN regexp_matches(f[46], '^[\x{00}-\x{20}]*-') THEN -1.0 ELSE 1.0 END) * CAST(TRY_CAST('0x' || replace(regexp_extract(f[46], '0[xX]([0-9a-fA-F]*\.?[0-9a-fA-F]*)[pP]', 1), '.', '') AS HUGEINT) AS DOUBLE) * pow(2.0, TRY_CAST(regexp_extract(f[46], '[pP]([+-]?[0-9]+)', 1) AS INTEGER) - 4 * length(regexp_extract(f[46], '0[xX][0-9a-fA-F]*\.([0-9a-fA-F]*)[pP]', 1))) ELSE TRY_CAST(regexp_replace(regexp_replace(f[46], '^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END END, 0.0) AS cnywinprice,
  f[47] AS imei,
  f[48] AS mac,
  f[49] AS idfa,
  f[50] AS openudid,
  f[51] AS androidid,
  f[52] AS rtbprovince,
  f[53] AS rtbcity,
  f[54] AS rtbdistrict,
  f[55] AS rtbstreet,
  f[56] AS storeurl,
  f[57] AS realip,
  CASE WHEN (regexp_full_match(f[58], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[58] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)) THEN CAST(f[58] AS INTEGER) ELSE 0 END AS isqualityapp,
  coalesce(CASE WHEN regexp_full_match(f[59], '[\x{00}-\x{20}]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)|(0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))[\x{00}-\x{20}]*') THEN CASE WHEN regexp_matches(f[59], '0[xX]') THEN (CASE WHEN regexp_matches(f[59], '^[\x{00}-\x{20}]*-') THEN -1.0 ELSE 1.0 END) * CAST(TRY_CAST('0x' || replace(regexp_extract(f[59], '0[xX]([0-9a-fA-F]*\.?[0-9a-fA-F]*)[pP]', 1), '.', '') AS HUGEINT) AS DOUBLE) * pow(2.0, TRY_CAST(regexp_extract(f[59], '[pP]([+-]?[0-9]+)', 1) AS INTEGER) - 4 * length(regexp_extract(f[59], '0[xX][0-9a-fA-F]*\.([0-9a-fA-F]*)[pP]', 1))) ELSE TRY_CAST(regexp_replace(regexp_replace(f[59], '^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END END, 0.0) AS bidfloor,
  CASE WHEN (regexp_full_match(f[60], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[60] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)) THEN CAST(f[60] AS INTEGER) ELSE 0 END AS aw,
  CASE WHEN (regexp_full_match(f[61], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[61] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)) THEN CAST(f[61] AS INTEGER) ELSE 0 END AS ah,
  f[62] AS imeimd5,
  f[63] AS macmd5,
  f[64] AS idfamd5,
  f[65] AS openudidmd5,
  f[66] AS androididmd5,
  f[67] AS imeisha1,
  f[68] AS macsha1,
  f[69] AS idfasha1,
  f[70] AS openudidsha1,
  f[71] AS androididsha1,
  f[72] AS uuidunknow,
  f[73] AS userid,
  CASE WHEN (regexp_full_match(f[74], '[+-]?[0-9]+') AND coalesce(TRY_CAST(f[74] AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)) THEN CAST(f[74] AS INTEGER) ELSE 0 END AS iptype,
  coalesce(CASE WHEN regexp_full_match(f[75], '[\x{00}-\x{20}]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)|(0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))[\x{00}-\x{20}]*') THEN CASE WHEN regexp_matches(f[75], '0[xX]') THEN (CASE WHEN regexp_matches(f[75], '^[\x{00}-\x{20}]*-') THEN -1.0 ELSE 1.0 END) * CAST(TRY_CAST('0x' || replace(regexp_extract(f[75], '0[xX]([0-9a-fA-F]*\.?[0-9a-fA-F]*)[pP]', 1), '.', '') AS HUGEINT) AS DOUBLE) * pow(2.0, TRY_CAST(regexp_extract(f[75], '[pP]([+-]?[0-9]+)', 1) AS INTEGER) - 4 * length(regexp_extract(f[75], '0[xX][0-9a-fA-F]*\.([0-9a-fA-F]*)[pP]', 1))) ELSE TRY_CAST(regexp_replace(regexp_replace(f[75], '^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END END, 0.0) AS initbidprice,
  coalesce(CASE WHEN regexp_full_match(f[76], '[\x{00}-\x{20}]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)|(0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))[\x{00}-\x{20}]*') THEN CASE WHEN regexp_matches(f[76], '0[xX]') THEN (CASE WHEN regexp_matches(f[76], '^[\x{00}-\x{20}]*-') THEN -1.0 ELSE 1.0 END) * CAST(TRY_CAST('0x' || replace(regexp_extract(f[76], '0[xX]([0-9a-fA-F]*\.?[0-9a-fA-F]*)[pP]', 1), '.', '') AS HUGEINT) AS DOUBLE) * pow(2.0, TRY_CAST(regexp_extract(f[76], '[pP]([+-]?[0-9]+)', 1) AS INTEGER) - 4 * length(regexp_extract(f[76], '0[xX][0-9a-fA-F]*\.([0-9a-fA-F]*)[pP]', 1))) ELSE TRY_CAST(regexp_replace(regexp_replace(f[76], '^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END END, 0.0) AS adpayment,
  coalesce(CASE WHEN regexp_full_match(f[77], '[\x{00}-\x{20}]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)|(0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))[\x{00}-\x{20}]*') THEN CASE WHEN regexp_matches(f[77], '0[xX]') THEN (CASE WHEN regexp_matches(f[77], '^[\x{00}-\x{20}]*-') THEN -1.0 ELSE 1.0 END) * CAST(TRY_CAST('0x' || replace(regexp_extract(f[77], '0[xX]([0-9a-fA-F]*\.?[0-9a-fA-F]*)[pP]', 1), '.', '') AS HUGEINT) AS DOUBLE) * pow(2.0, TRY_CAST(regexp_extract(f[77], '[pP]([+-]?[0-9]+)', 1) AS INTEGER) - 4 * length(regexp_extract(f[77], '0[xX][0-9a-fA-F]*\.([0-9a-fA-F]*)[pP]', 1))) ELSE TRY_CAST(regexp_replace(regexp_replace(f[77], '^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END END, 0.0) AS agentrate,
  coalesce(CASE WHEN regexp_full_match(f[78], '[\x{00}-\x{20}]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)|(0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))[\x{00}-\x{20}]*') THEN CASE WHEN regexp_matches(f[78], '0[xX]') THEN (CASE WHEN regexp_matches(f[78], '^[\x{00}-\x{20}]*-') THEN -1.0 ELSE 1.0 END) * CAST(TRY_CAST('0x' || replace(regexp_extract(f[78], '0[xX]([0-9a-fA-F]*\.?[0-9a-fA-F]*)[pP]', 1), '.', '') AS HUGEINT) AS DOUBLE) * pow(2.0, TRY_CAST(regexp_extract(f[78], '[pP]([+-]?[0-9]+)', 1) AS INTEGER) - 4 * length(regexp_extract(f[78], '0[xX][0-9a-fA-F]*\.([0-9a-fA-F]*)[pP]', 1))) ELSE TRY_CAST(regexp_replace(regexp_replace(f[78], '^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END END, 0.0) AS lomarkrate,
  coalesce(CASE WHEN regexp_full_match(f[79], '[\x{00}-\x{20}]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)|(0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))[\x{00}-\x{20}]*') THEN CASE WHEN regexp_matches(f[79], '0[xX]') THEN (CASE WHEN regexp_matches(f[79], '^[\x{00}-\x{20}]*-') THEN -1.0 ELSE 1.0 END) * CAST(TRY_CAST('0x' || replace(regexp_extract(f[79], '0[xX]([0-9a-fA-F]*\.?[0-9a-fA-F]*)[pP]', 1), '.', '') AS HUGEINT) AS DOUBLE) * pow(2.0, TRY_CAST(regexp_extract(f[79], '[pP]([+-]?[0-9]+)', 1) AS INTEGER) - 4 * length(regexp_extract(f[79], '0[xX][0-9a-fA-F]*\.([0-9a-fA-F]*)[pP]', 1))) ELSE TRY_CAST(regexp_replace(regexp_replace(f[79], '^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END END, 0.0) AS adxrate,
  f[80] AS title,
  f[81] AS keywords,
  f[82] AS tagid,
  f[83] AS callbackdate,
  f[84] AS channelid,
  CASE WHEN (regexp_full_match(CASE WHEN value = repeat(',', 85) THEN ',' ELSE f[85] END, '[+-]?[0-9]+') AND coalesce(TRY_CAST(CASE WHEN value = repeat(',', 85) THEN ',' ELSE f[85] END AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)) THEN CAST(CASE WHEN value = repeat(',', 85) THEN ',' ELSE f[85] END AS INTEGER) ELSE 0 END AS mediatype
FROM kept
