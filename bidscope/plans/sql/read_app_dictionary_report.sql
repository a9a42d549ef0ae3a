-- Report-mode app dictionary, repeats kept.
SELECT appid, dict_name FROM (
    SELECT f[5] AS appid, f[2] AS dict_name
    FROM (SELECT string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f FROM app_dict_lines)
    WHERE len(f) = 5
  ) d
