-- Business-area text of each successful geocoder response.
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
)
SELECT long, lat, fetched_at, business FROM found
