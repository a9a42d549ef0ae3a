-- Keyword tags of suitable length that are not stop words.
SELECT sessionid, 'K' || w AS tag, CAST(1 AS BIGINT) AS weight
FROM (SELECT sessionid, unnest(string_split(keywords, '|')) AS w FROM bid_events)
WHERE (length(w) + length(regexp_replace(w, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 3 AND 8 AND w NOT IN (SELECT value FROM stopword_lines)
