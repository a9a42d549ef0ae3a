-- Each store key with the latest userTags value.
SELECT row_key, arg_max(value, written_at) FILTER (WHERE qualifier = 'userTags') AS value
FROM profile_cells GROUP BY row_key
