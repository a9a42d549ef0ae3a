-- Share of auctions that a bid of each price would win, by direct comparison of all auctions of a channel.
WITH a AS (
  SELECT adplatformproviderid, iswin = 1 AS won, CASE WHEN iswin = 1 THEN winprice ELSE bidprice END AS price
  FROM bid_events WHERE requestmode = 1 AND iseffective = 1 AND isbilling = 1 AND isbid = 1
), p AS (
  SELECT w.adplatformproviderid, w.price, w.wins, count(*) AS contested
  FROM (SELECT adplatformproviderid, price, count(*) AS wins FROM a WHERE won GROUP BY ALL) w
  JOIN a ON a.adplatformproviderid = w.adplatformproviderid AND a.price >= w.price
  GROUP BY ALL
)
SELECT p.adplatformproviderid, p.price, p.wins, p.contested, 1 - product(1 - q.wins / q.contested) AS winrate
FROM p JOIN p q ON p.adplatformproviderid = q.adplatformproviderid AND q.price <= p.price
GROUP BY ALL
