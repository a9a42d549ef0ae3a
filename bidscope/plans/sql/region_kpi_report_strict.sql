-- Funnel report per province and city; a win needs a bid, undefined rates are 0.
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
