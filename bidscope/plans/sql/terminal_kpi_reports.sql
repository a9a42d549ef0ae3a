-- Carrier, network, operating-system and device-type reports.
SELECT 'ispname' AS report, ispname AS label,
  rawrequest, validrequest, adrequest, joinbidding, succbidding,
  CASE WHEN joinbidding = 0 THEN NULL ELSE CAST(succbidding AS DOUBLE) / joinbidding END AS biddingsuccrate,
  showcount, clickcount,
  CASE WHEN showcount = 0 THEN NULL ELSE CAST(clickcount AS DOUBLE) / showcount END AS clickrate,
  CAST(cost AS DOUBLE) / 1000 AS adcost,
  CAST(spend AS DOUBLE) / 1000 AS adconsumer
FROM (
  SELECT ispname,
    count(*) FILTER (WHERE requestmode = 1) AS rawrequest,
    count(*) FILTER (WHERE requestmode = 1 AND processnode >= 2) AS validrequest,
    count(*) FILTER (WHERE requestmode = 1 AND processnode = 3) AS adrequest,
    count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1) AS joinbidding,
    count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0) AS succbidding,
    count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS showcount,
    count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1) AS clickcount,
    coalesce(sum(winprice) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1), 0) AS cost,
    coalesce(sum(adpayment) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1), 0) AS spend
  FROM bid_events
  GROUP BY ispname
) g
UNION ALL
SELECT 'networkmannername' AS report, networkmannername AS label,
  rawrequest, validrequest, adrequest, joinbidding, succbidding,
  CASE WHEN joinbidding = 0 THEN NULL ELSE CAST(succbidding AS DOUBLE) / joinbidding END AS biddingsuccrate,
  showcount, clickcount,
  CASE WHEN showcount = 0 THEN NULL ELSE CAST(clickcount AS DOUBLE) / showcount END AS clickrate,
  CAST(cost AS DOUBLE) / 1000 AS adcost,
  CAST(spend AS DOUBLE) / 1000 AS adconsumer
FROM (
  SELECT networkmannername,
    count(*) FILTER (WHERE requestmode = 1) AS rawrequest,
    count(*) FILTER (WHERE requestmode = 1 AND processnode >= 2) AS validrequest,
    count(*) FILTER (WHERE requestmode = 1 AND processnode = 3) AS adrequest,
    count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1) AS joinbidding,
    count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0) AS succbidding,
    count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS showcount,
    count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1) AS clickcount,
    coalesce(sum(winprice) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1), 0) AS cost,
    coalesce(sum(adpayment) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1), 0) AS spend
  FROM bid_events
  GROUP BY networkmannername
) g
UNION ALL
SELECT 'client' AS report, CASE WHEN client = 1 THEN 'android' WHEN client = 2 THEN 'ios' WHEN client IN (3, 4) THEN 'wp' ELSE '其他' END AS label,
  rawrequest, validrequest, adrequest, joinbidding, succbidding,
  CASE WHEN joinbidding = 0 THEN NULL ELSE CAST(succbidding AS DOUBLE) / joinbidding END AS biddingsuccrate,
  showcount, clickcount,
  CASE WHEN showcount = 0 THEN NULL ELSE CAST(clickcount AS DOUBLE) / showcount END AS clickrate,
  CAST(cost AS DOUBLE) / 1000 AS adcost,
  CAST(spend AS DOUBLE) / 1000 AS adconsumer
FROM (
  SELECT client,
    count(*) FILTER (WHERE requestmode = 1) AS rawrequest,
    count(*) FILTER (WHERE requestmode = 1 AND processnode >= 2) AS validrequest,
    count(*) FILTER (WHERE requestmode = 1 AND processnode = 3) AS adrequest,
    count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1) AS joinbidding,
    count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0) AS succbidding,
    count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS showcount,
    count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1) AS clickcount,
    coalesce(sum(winprice) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1), 0) AS cost,
    coalesce(sum(adpayment) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1), 0) AS spend
  FROM bid_events
  GROUP BY client
) g
UNION ALL
SELECT 'devicetype' AS report, CASE WHEN devicetype = 1 THEN '手机' WHEN devicetype = 2 THEN '平板' ELSE '其他' END AS label,
  rawrequest, validrequest, adrequest, joinbidding, succbidding,
  CASE WHEN joinbidding = 0 THEN NULL ELSE CAST(succbidding AS DOUBLE) / joinbidding END AS biddingsuccrate,
  showcount, clickcount,
  CASE WHEN showcount = 0 THEN NULL ELSE CAST(clickcount AS DOUBLE) / showcount END AS clickrate,
  CAST(cost AS DOUBLE) / 1000 AS adcost,
  CAST(spend AS DOUBLE) / 1000 AS adconsumer
FROM (
  SELECT devicetype,
    count(*) FILTER (WHERE requestmode = 1) AS rawrequest,
    count(*) FILTER (WHERE requestmode = 1 AND processnode >= 2) AS validrequest,
    count(*) FILTER (WHERE requestmode = 1 AND processnode = 3) AS adrequest,
    count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1) AS joinbidding,
    count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0) AS succbidding,
    count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS showcount,
    count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1) AS clickcount,
    coalesce(sum(winprice) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1), 0) AS cost,
    coalesce(sum(adpayment) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1), 0) AS spend
  FROM bid_events
  GROUP BY devicetype
) g
