-- Store after removing, per key and qualifier, as many latest versions as requested.
SELECT row_key, qualifier, value, written_at
FROM (
  SELECT c.*, row_number() OVER (PARTITION BY c.row_key, c.qualifier ORDER BY c.written_at DESC) AS rn,
         coalesce(r.n, 0) AS removed
  FROM profile_cells c
  LEFT JOIN (SELECT row_key, qualifier, count(*) AS n FROM profile_removals GROUP BY row_key, qualifier) r
    ON c.row_key = r.row_key AND c.qualifier = r.qualifier
) WHERE rn = removed + 1
