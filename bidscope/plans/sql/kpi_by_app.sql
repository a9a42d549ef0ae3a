-- Funnel report per app through the report-mode dictionary.
SELECT CASE WHEN appname = '' THEN dict_name ELSE appname END AS appname,
  rawrequest, validrequest, adrequest, joinbidding, succbidding,
  CASE WHEN joinbidding = 0 THEN NULL ELSE CAST(succbidding AS DOUBLE) / joinbidding END AS biddingsuccrate,
  showcount, clickcount,
  CASE WHEN showcount = 0 THEN NULL ELSE CAST(clickcount AS DOUBLE) / showcount END AS clickrate,
  CAST(cost AS DOUBLE) / 1000 AS adcost,
  CAST(spend AS DOUBLE) / 1000 AS adconsumer
FROM (
  SELECT appname, appid, dict_name,
    count(*) FILTER (WHERE requestmode = 1 AND processnode >= 1) AS rawrequest,
    count(*) FILTER (WHERE requestmode = 1 AND processnode >= 2) AS validrequest,
    count(*) FILTER (WHERE requestmode = 1 AND processnode = 3) AS adrequest,
    count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1) AS joinbidding,
    count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0) AS succbidding,
    count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS showcount,
    count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1) AS clickcount,
    coalesce(sum(winprice) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1), 0) AS cost,
    coalesce(sum(adpayment) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1), 0) AS spend
  FROM (
  SELECT b.*, d.dict_name
  FROM bid_events b LEFT JOIN (
    SELECT f[5] AS appid, f[2] AS dict_name
    FROM (SELECT string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f FROM app_dict_lines)
    WHERE len(f) = 5
  ) d ON b.appid = d.appid
)
  GROUP BY appname, appid, dict_name
) g
