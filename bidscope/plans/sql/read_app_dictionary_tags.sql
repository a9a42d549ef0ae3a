-- Tag-mode app dictionary, one name per id.
SELECT appid, name FROM (
    SELECT f[5] AS appid, max(f[2]) AS name
    FROM (SELECT string_split(value, chr(9)) AS f FROM app_dict_lines)
    WHERE len(f) = 5
    GROUP BY f[5]
  ) t
