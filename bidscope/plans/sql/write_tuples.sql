-- The strict regional report as (v1,...) lines; doubles as the shortest round-trip text in Java's layout.
SELECT '(' || coalesce(provincename, 'null') || ',' || coalesce(cityname, 'null') || ',' || coalesce(CAST(rawrequest AS VARCHAR), 'null') || ',' || coalesce(CAST(validrequest AS VARCHAR), 'null') || ',' || coalesce(CAST(adrequest AS VARCHAR), 'null') || ',' || coalesce(CAST(joinbidding AS VARCHAR), 'null') || ',' || coalesce(CAST(succbidding AS VARCHAR), 'null') || ',' || CASE WHEN biddingsuccrate IS NULL THEN 'null' WHEN isnan(biddingsuccrate) THEN 'NaN' WHEN isinf(biddingsuccrate) THEN CASE WHEN biddingsuccrate > 0 THEN 'Infinity' ELSE '-Infinity' END WHEN biddingsuccrate = 0 THEN CASE WHEN biddingsuccrate < 0 OR (biddingsuccrate = 0 AND CAST(biddingsuccrate AS VARCHAR) LIKE '-%') THEN '-' ELSE '' END || '0.0' ELSE CASE WHEN biddingsuccrate < 0 OR (biddingsuccrate = 0 AND CAST(biddingsuccrate AS VARCHAR) LIKE '-%') THEN '-' ELSE '' END || CASE WHEN abs(biddingsuccrate) >= 0.001 AND abs(biddingsuccrate) < 10000000 THEN CASE WHEN CAST(length(split_part(regexp_extract(CAST(abs(biddingsuccrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 1)) + coalesce(TRY_CAST(regexp_extract(CAST(abs(biddingsuccrate) AS VARCHAR), 'e([+-]?[0-9]+)$', 1) AS INTEGER), 0) - (length((split_part(regexp_extract(CAST(abs(biddingsuccrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(biddingsuccrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 2))) - length(ltrim((split_part(regexp_extract(CAST(abs(biddingsuccrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(biddingsuccrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 2)), '0'))) - 1 AS INTEGER) >= 0 THEN rpad(substr(rtrim(ltrim((split_part(regexp_extract(CAST(abs(biddingsuccrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(biddingsuccrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 2)), '0'), '0'), 1, CAST(length(split_part(regexp_extract(CAST(abs(biddingsuccrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 1)) + coalesce(TRY_CAST(regexp_extract(CAST(abs(biddingsuccrate) AS VARCHAR), 'e([+-]?[0-9]+)$', 1) AS INTEGER), 0) - (length((split_part(regexp_extract(CAST(abs(biddingsuccrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(biddingsuccrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 2))) - length(ltrim((split_part(regexp_extract(CAST(abs(biddingsuccrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(biddingsuccrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 2)), '0'))) - 1 AS INTEGER) + 1), CAST(length(split_part(regexp_extract(CAST(abs(biddingsuccrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 1)) + coalesce(TRY_CAST(regexp_extract(CAST(abs(biddingsuccrate) AS VARCHAR), 'e([+-]?[0-9]+)$', 1) AS INTEGER), 0) - (length((split_part(regexp_extract(CAST(abs(biddingsuccrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(biddingsuccrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 2))) - length(ltrim((split_part(regexp_extract(CAST(abs(biddingsuccrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(biddingsuccrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 2)), '0'))) - 1 AS INTEGER) + 1, '0') || '.' || coalesce(nullif(substr(rtrim(ltrim((split_part(regexp_extract(CAST(abs(biddingsuccrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(biddingsuccrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 2)), '0'), '0'), CAST(length(split_part(regexp_extract(CAST(abs(biddingsuccrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 1)) + coalesce(TRY_CAST(regexp_extract(CAST(abs(biddingsuccrate) AS VARCHAR), 'e([+-]?[0-9]+)$', 1) AS INTEGER), 0) - (length((split_part(regexp_extract(CAST(abs(biddingsuccrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(biddingsuccrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 2))) - length(ltrim((split_part(regexp_extract(CAST(abs(biddingsuccrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(biddingsuccrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 2)), '0'))) - 1 AS INTEGER) + 2), ''), '0') ELSE '0.' || repeat('0', -CAST(length(split_part(regexp_extract(CAST(abs(biddingsuccrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 1)) + coalesce(TRY_CAST(regexp_extract(CAST(abs(biddingsuccrate) AS VARCHAR), 'e([+-]?[0-9]+)$', 1) AS INTEGER), 0) - (length((split_part(regexp_extract(CAST(abs(biddingsuccrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(biddingsuccrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 2))) - length(ltrim((split_part(regexp_extract(CAST(abs(biddingsuccrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(biddingsuccrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 2)), '0'))) - 1 AS INTEGER) - 1) || rtrim(ltrim((split_part(regexp_extract(CAST(abs(biddingsuccrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(biddingsuccrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 2)), '0'), '0') END ELSE substr(rtrim(ltrim((split_part(regexp_extract(CAST(abs(biddingsuccrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(biddingsuccrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 2)), '0'), '0'), 1, 1) || '.' || coalesce(nullif(substr(rtrim(ltrim((split_part(regexp_extract(CAST(abs(biddingsuccrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(biddingsuccrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 2)), '0'), '0'), 2), ''), '0') || 'E' || CAST(CAST(length(split_part(regexp_extract(CAST(abs(biddingsuccrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 1)) + coalesce(TRY_CAST(regexp_extract(CAST(abs(biddingsuccrate) AS VARCHAR), 'e([+-]?[0-9]+)$', 1) AS INTEGER), 0) - (length((split_part(regexp_extract(CAST(abs(biddingsuccrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(biddingsuccrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 2))) - length(ltrim((split_part(regexp_extract(CAST(abs(biddingsuccrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(biddingsuccrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 2)), '0'))) - 1 AS INTEGER) AS VARCHAR) END END || ',' || coalesce(CAST(showcount AS VARCHAR), 'null') || ',' || coalesce(CAST(clickcount AS VARCHAR), 'null') || ',' || CASE WHEN clickrate IS NULL THEN 'null' WHEN isnan(clickrate) THEN 'NaN' WHEN isinf(clickrate) THEN CASE WHEN clickrate > 0 THEN 'Infinity' ELSE '-Infinity' END WHEN clickrate = 0 THEN CASE WHEN clickrate < 0 OR (clickrate = 0 AND CAST(clickrate AS VARCHAR) LIKE '-%') THEN '-' ELSE '' END || '0.0' ELSE CASE WHEN clickrate < 0 OR (clickrate = 0 AND CAST(clickrate AS VARCHAR) LIKE '-%') THEN '-' ELSE '' END || CASE WHEN abs(clickrate) >= 0.001 AND abs(clickrate) < 10000000 THEN CASE WHEN CAST(length(split_part(regexp_extract(CAST(abs(clickrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 1)) + coalesce(TRY_CAST(regexp_extract(CAST(abs(clickrate) AS VARCHAR), 'e([+-]?[0-9]+)$', 1) AS INTEGER), 0) - (length((split_part(regexp_extract(CAST(abs(clickrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(clickrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 2))) - length(ltrim((split_part(regexp_extract(CAST(abs(clickrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(clickrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 2)), '0'))) - 1 AS INTEGER) >= 0 THEN rpad(substr(rtrim(ltrim((split_part(regexp_extract(CAST(abs(clickrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(clickrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 2)), '0'), '0'), 1, CAST(length(split_part(regexp_extract(CAST(abs(clickrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 1)) + coalesce(TRY_CAST(regexp_extract(CAST(abs(clickrate) AS VARCHAR), 'e([+-]?[0-9]+)$', 1) AS INTEGER), 0) - (length((split_part(regexp_extract(CAST(abs(clickrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(clickrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 2))) - length(ltrim((split_part(regexp_extract(CAST(abs(clickrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(clickrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 2)), '0'))) - 1 AS INTEGER) + 1), CAST(length(split_part(regexp_extract(CAST(abs(clickrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 1)) + coalesce(TRY_CAST(regexp_extract(CAST(abs(clickrate) AS VARCHAR), 'e([+-]?[0-9]+)$', 1) AS INTEGER), 0) - (length((split_part(regexp_extract(CAST(abs(clickrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(clickrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 2))) - length(ltrim((split_part(regexp_extract(CAST(abs(clickrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(clickrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 2)), '0'))) - 1 AS INTEGER) + 1, '0') || '.' || coalesce(nullif(substr(rtrim(ltrim((split_part(regexp_extract(CAST(abs(clickrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(clickrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 2)), '0'), '0'), CAST(length(split_part(regexp_extract(CAST(abs(clickrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 1)) + coalesce(TRY_CAST(regexp_extract(CAST(abs(clickrate) AS VARCHAR), 'e([+-]?[0-9]+)$', 1) AS INTEGER), 0) - (length((split_part(regexp_extract(CAST(abs(clickrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(clickrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 2))) - length(ltrim((split_part(regexp_extract(CAST(abs(clickrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(clickrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 2)), '0'))) - 1 AS INTEGER) + 2), ''), '0') ELSE '0.' || repeat('0', -CAST(length(split_part(regexp_extract(CAST(abs(clickrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 1)) + coalesce(TRY_CAST(regexp_extract(CAST(abs(clickrate) AS VARCHAR), 'e([+-]?[0-9]+)$', 1) AS INTEGER), 0) - (length((split_part(regexp_extract(CAST(abs(clickrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(clickrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 2))) - length(ltrim((split_part(regexp_extract(CAST(abs(clickrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(clickrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 2)), '0'))) - 1 AS INTEGER) - 1) || rtrim(ltrim((split_part(regexp_extract(CAST(abs(clickrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(clickrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 2)), '0'), '0') END ELSE substr(rtrim(ltrim((split_part(regexp_extract(CAST(abs(clickrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(clickrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 2)), '0'), '0'), 1, 1) || '.' || coalesce(nullif(substr(rtrim(ltrim((split_part(regexp_extract(CAST(abs(clickrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(clickrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 2)), '0'), '0'), 2), ''), '0') || 'E' || CAST(CAST(length(split_part(regexp_extract(CAST(abs(clickrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 1)) + coalesce(TRY_CAST(regexp_extract(CAST(abs(clickrate) AS VARCHAR), 'e([+-]?[0-9]+)$', 1) AS INTEGER), 0) - (length((split_part(regexp_extract(CAST(abs(clickrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(clickrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 2))) - length(ltrim((split_part(regexp_extract(CAST(abs(clickrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(clickrate) AS VARCHAR), '^([0-9.]+)', 1), '.', 2)), '0'))) - 1 AS INTEGER) AS VARCHAR) END END || ',' || CASE WHEN adcost IS NULL THEN 'null' WHEN isnan(adcost) THEN 'NaN' WHEN isinf(adcost) THEN CASE WHEN adcost > 0 THEN 'Infinity' ELSE '-Infinity' END WHEN adcost = 0 THEN CASE WHEN adcost < 0 OR (adcost = 0 AND CAST(adcost AS VARCHAR) LIKE '-%') THEN '-' ELSE '' END || '0.0' ELSE CASE WHEN adcost < 0 OR (adcost = 0 AND CAST(adcost AS VARCHAR) LIKE '-%') THEN '-' ELSE '' END || CASE WHEN abs(adcost) >= 0.001 AND abs(adcost) < 10000000 THEN CASE WHEN CAST(length(split_part(regexp_extract(CAST(abs(adcost) AS VARCHAR), '^([0-9.]+)', 1), '.', 1)) + coalesce(TRY_CAST(regexp_extract(CAST(abs(adcost) AS VARCHAR), 'e([+-]?[0-9]+)$', 1) AS INTEGER), 0) - (length((split_part(regexp_extract(CAST(abs(adcost) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(adcost) AS VARCHAR), '^([0-9.]+)', 1), '.', 2))) - length(ltrim((split_part(regexp_extract(CAST(abs(adcost) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(adcost) AS VARCHAR), '^([0-9.]+)', 1), '.', 2)), '0'))) - 1 AS INTEGER) >= 0 THEN rpad(substr(rtrim(ltrim((split_part(regexp_extract(CAST(abs(adcost) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(adcost) AS VARCHAR), '^([0-9.]+)', 1), '.', 2)), '0'), '0'), 1, CAST(length(split_part(regexp_extract(CAST(abs(adcost) AS VARCHAR), '^([0-9.]+)', 1), '.', 1)) + coalesce(TRY_CAST(regexp_extract(CAST(abs(adcost) AS VARCHAR), 'e([+-]?[0-9]+)$', 1) AS INTEGER), 0) - (length((split_part(regexp_extract(CAST(abs(adcost) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(adcost) AS VARCHAR), '^([0-9.]+)', 1), '.', 2))) - length(ltrim((split_part(regexp_extract(CAST(abs(adcost) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(adcost) AS VARCHAR), '^([0-9.]+)', 1), '.', 2)), '0'))) - 1 AS INTEGER) + 1), CAST(length(split_part(regexp_extract(CAST(abs(adcost) AS VARCHAR), '^([0-9.]+)', 1), '.', 1)) + coalesce(TRY_CAST(regexp_extract(CAST(abs(adcost) AS VARCHAR), 'e([+-]?[0-9]+)$', 1) AS INTEGER), 0) - (length((split_part(regexp_extract(CAST(abs(adcost) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(adcost) AS VARCHAR), '^([0-9.]+)', 1), '.', 2))) - length(ltrim((split_part(regexp_extract(CAST(abs(adcost) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(adcost) AS VARCHAR), '^([0-9.]+)', 1), '.', 2)), '0'))) - 1 AS INTEGER) + 1, '0') || '.' || coalesce(nullif(substr(rtrim(ltrim((split_part(regexp_extract(CAST(abs(adcost) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(adcost) AS VARCHAR), '^([0-9.]+)', 1), '.', 2)), '0'), '0'), CAST(length(split_part(regexp_extract(CAST(abs(adcost) AS VARCHAR), '^([0-9.]+)', 1), '.', 1)) + coalesce(TRY_CAST(regexp_extract(CAST(abs(adcost) AS VARCHAR), 'e([+-]?[0-9]+)$', 1) AS INTEGER), 0) - (length((split_part(regexp_extract(CAST(abs(adcost) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(adcost) AS VARCHAR), '^([0-9.]+)', 1), '.', 2))) - length(ltrim((split_part(regexp_extract(CAST(abs(adcost) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(adcost) AS VARCHAR), '^([0-9.]+)', 1), '.', 2)), '0'))) - 1 AS INTEGER) + 2), ''), '0') ELSE '0.' || repeat('0', -CAST(length(split_part(regexp_extract(CAST(abs(adcost) AS VARCHAR), '^([0-9.]+)', 1), '.', 1)) + coalesce(TRY_CAST(regexp_extract(CAST(abs(adcost) AS VARCHAR), 'e([+-]?[0-9]+)$', 1) AS INTEGER), 0) - (length((split_part(regexp_extract(CAST(abs(adcost) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(adcost) AS VARCHAR), '^([0-9.]+)', 1), '.', 2))) - length(ltrim((split_part(regexp_extract(CAST(abs(adcost) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(adcost) AS VARCHAR), '^([0-9.]+)', 1), '.', 2)), '0'))) - 1 AS INTEGER) - 1) || rtrim(ltrim((split_part(regexp_extract(CAST(abs(adcost) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(adcost) AS VARCHAR), '^([0-9.]+)', 1), '.', 2)), '0'), '0') END ELSE substr(rtrim(ltrim((split_part(regexp_extract(CAST(abs(adcost) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(adcost) AS VARCHAR), '^([0-9.]+)', 1), '.', 2)), '0'), '0'), 1, 1) || '.' || coalesce(nullif(substr(rtrim(ltrim((split_part(regexp_extract(CAST(abs(adcost) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(adcost) AS VARCHAR), '^([0-9.]+)', 1), '.', 2)), '0'), '0'), 2), ''), '0') || 'E' || CAST(CAST(length(split_part(regexp_extract(CAST(abs(adcost) AS VARCHAR), '^([0-9.]+)', 1), '.', 1)) + coalesce(TRY_CAST(regexp_extract(CAST(abs(adcost) AS VARCHAR), 'e([+-]?[0-9]+)$', 1) AS INTEGER), 0) - (length((split_part(regexp_extract(CAST(abs(adcost) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(adcost) AS VARCHAR), '^([0-9.]+)', 1), '.', 2))) - length(ltrim((split_part(regexp_extract(CAST(abs(adcost) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(adcost) AS VARCHAR), '^([0-9.]+)', 1), '.', 2)), '0'))) - 1 AS INTEGER) AS VARCHAR) END END || ',' || CASE WHEN adconsumer IS NULL THEN 'null' WHEN isnan(adconsumer) THEN 'NaN' WHEN isinf(adconsumer) THEN CASE WHEN adconsumer > 0 THEN 'Infinity' ELSE '-Infinity' END WHEN adconsumer = 0 THEN CASE WHEN adconsumer < 0 OR (adconsumer = 0 AND CAST(adconsumer AS VARCHAR) LIKE '-%') THEN '-' ELSE '' END || '0.0' ELSE CASE WHEN adconsumer < 0 OR (adconsumer = 0 AND CAST(adconsumer AS VARCHAR) LIKE '-%') THEN '-' ELSE '' END || CASE WHEN abs(adconsumer) >= 0.001 AND abs(adconsumer) < 10000000 THEN CASE WHEN CAST(length(split_part(regexp_extract(CAST(abs(adconsumer) AS VARCHAR), '^([0-9.]+)', 1), '.', 1)) + coalesce(TRY_CAST(regexp_extract(CAST(abs(adconsumer) AS VARCHAR), 'e([+-]?[0-9]+)$', 1) AS INTEGER), 0) - (length((split_part(regexp_extract(CAST(abs(adconsumer) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(adconsumer) AS VARCHAR), '^([0-9.]+)', 1), '.', 2))) - length(ltrim((split_part(regexp_extract(CAST(abs(adconsumer) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(adconsumer) AS VARCHAR), '^([0-9.]+)', 1), '.', 2)), '0'))) - 1 AS INTEGER) >= 0 THEN rpad(substr(rtrim(ltrim((split_part(regexp_extract(CAST(abs(adconsumer) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(adconsumer) AS VARCHAR), '^([0-9.]+)', 1), '.', 2)), '0'), '0'), 1, CAST(length(split_part(regexp_extract(CAST(abs(adconsumer) AS VARCHAR), '^([0-9.]+)', 1), '.', 1)) + coalesce(TRY_CAST(regexp_extract(CAST(abs(adconsumer) AS VARCHAR), 'e([+-]?[0-9]+)$', 1) AS INTEGER), 0) - (length((split_part(regexp_extract(CAST(abs(adconsumer) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(adconsumer) AS VARCHAR), '^([0-9.]+)', 1), '.', 2))) - length(ltrim((split_part(regexp_extract(CAST(abs(adconsumer) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(adconsumer) AS VARCHAR), '^([0-9.]+)', 1), '.', 2)), '0'))) - 1 AS INTEGER) + 1), CAST(length(split_part(regexp_extract(CAST(abs(adconsumer) AS VARCHAR), '^([0-9.]+)', 1), '.', 1)) + coalesce(TRY_CAST(regexp_extract(CAST(abs(adconsumer) AS VARCHAR), 'e([+-]?[0-9]+)$', 1) AS INTEGER), 0) - (length((split_part(regexp_extract(CAST(abs(adconsumer) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(adconsumer) AS VARCHAR), '^([0-9.]+)', 1), '.', 2))) - length(ltrim((split_part(regexp_extract(CAST(abs(adconsumer) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(adconsumer) AS VARCHAR), '^([0-9.]+)', 1), '.', 2)), '0'))) - 1 AS INTEGER) + 1, '0') || '.' || coalesce(nullif(substr(rtrim(ltrim((split_part(regexp_extract(CAST(abs(adconsumer) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(adconsumer) AS VARCHAR), '^([0-9.]+)', 1), '.', 2)), '0'), '0'), CAST(length(split_part(regexp_extract(CAST(abs(adconsumer) AS VARCHAR), '^([0-9.]+)', 1), '.', 1)) + coalesce(TRY_CAST(regexp_extract(CAST(abs(adconsumer) AS VARCHAR), 'e([+-]?[0-9]+)$', 1) AS INTEGER), 0) - (length((split_part(regexp_extract(CAST(abs(adconsumer) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(adconsumer) AS VARCHAR), '^([0-9.]+)', 1), '.', 2))) - length(ltrim((split_part(regexp_extract(CAST(abs(adconsumer) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(adconsumer) AS VARCHAR), '^([0-9.]+)', 1), '.', 2)), '0'))) - 1 AS INTEGER) + 2), ''), '0') ELSE '0.' || repeat('0', -CAST(length(split_part(regexp_extract(CAST(abs(adconsumer) AS VARCHAR), '^([0-9.]+)', 1), '.', 1)) + coalesce(TRY_CAST(regexp_extract(CAST(abs(adconsumer) AS VARCHAR), 'e([+-]?[0-9]+)$', 1) AS INTEGER), 0) - (length((split_part(regexp_extract(CAST(abs(adconsumer) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(adconsumer) AS VARCHAR), '^([0-9.]+)', 1), '.', 2))) - length(ltrim((split_part(regexp_extract(CAST(abs(adconsumer) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(adconsumer) AS VARCHAR), '^([0-9.]+)', 1), '.', 2)), '0'))) - 1 AS INTEGER) - 1) || rtrim(ltrim((split_part(regexp_extract(CAST(abs(adconsumer) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(adconsumer) AS VARCHAR), '^([0-9.]+)', 1), '.', 2)), '0'), '0') END ELSE substr(rtrim(ltrim((split_part(regexp_extract(CAST(abs(adconsumer) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(adconsumer) AS VARCHAR), '^([0-9.]+)', 1), '.', 2)), '0'), '0'), 1, 1) || '.' || coalesce(nullif(substr(rtrim(ltrim((split_part(regexp_extract(CAST(abs(adconsumer) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(adconsumer) AS VARCHAR), '^([0-9.]+)', 1), '.', 2)), '0'), '0'), 2), ''), '0') || 'E' || CAST(CAST(length(split_part(regexp_extract(CAST(abs(adconsumer) AS VARCHAR), '^([0-9.]+)', 1), '.', 1)) + coalesce(TRY_CAST(regexp_extract(CAST(abs(adconsumer) AS VARCHAR), 'e([+-]?[0-9]+)$', 1) AS INTEGER), 0) - (length((split_part(regexp_extract(CAST(abs(adconsumer) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(adconsumer) AS VARCHAR), '^([0-9.]+)', 1), '.', 2))) - length(ltrim((split_part(regexp_extract(CAST(abs(adconsumer) AS VARCHAR), '^([0-9.]+)', 1), '.', 1) || split_part(regexp_extract(CAST(abs(adconsumer) AS VARCHAR), '^([0-9.]+)', 1), '.', 2)), '0'))) - 1 AS INTEGER) AS VARCHAR) END END || ')' AS line
FROM (
SELECT provincename, cityname,
  rawrequest, validrequest, adrequest, joinbidding, succbidding,
  CASE WHEN joinbidding = 0 THEN 0.0 ELSE CAST(succbidding AS DOUBLE) / joinbidding END AS biddingsuccrate,
  showcount, clickcount,
  CASE WHEN showcount = 0 THEN 0.0 ELSE CAST(clickcount AS DOUBLE) / showcount END AS clickrate,
  CAST(cost AS DOUBLE) / 1000 AS adcost,
  CAST(spend AS DOUBLE) / 1000 AS adconsumer
FROM (
  SELECT provincename, cityname,
    count(*) FILTER (WHERE requestmode = 1 AND processnode >= 1) AS rawrequest,
    count(*) FILTER (WHERE requestmode = 1 AND processnode >= 2) AS validrequest,
    count(*) FILTER (WHERE requestmode = 1 AND processnode = 3) AS adrequest,
    count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1) AS joinbidding,
    count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0 AND isbid = 1) AS succbidding,
    count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS showcount,
    count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1) AS clickcount,
    coalesce(sum(winprice) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1), 0) AS cost,
    coalesce(sum(adpayment) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1), 0) AS spend
  FROM bid_events
  GROUP BY provincename, cityname
) g
) r
