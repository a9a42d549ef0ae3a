-- Funnel sums per day of seven reports.
SELECT day, report, key1, key2,
  count(*) FILTER (WHERE requestmode = 1) AS requests,
  count(*) FILTER (WHERE requestmode = 1 AND processnode >= 1) AS rawrequest,
  count(*) FILTER (WHERE requestmode = 1 AND processnode >= 2) AS validrequest,
  count(*) FILTER (WHERE requestmode = 1 AND processnode = 3) AS adrequest,
  count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1) AS joinbidding,
  count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0) AS succbidding,
  count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS showcount,
  count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1) AS clickcount,
  coalesce(sum(winprice) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1), 0) / 1000 AS adcost,
  coalesce(sum(adpayment) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1), 0) / 1000 AS adconsumer
FROM (
  SELECT left(requestdate, 10) AS day, *, unnest([
    {'report': 'region', 'key1': provincename, 'key2': cityname},
    {'report': 'appname', 'key1': appname, 'key2': appid},
    {'report': 'ispname', 'key1': ispname, 'key2': NULL},
    {'report': 'networkmannername', 'key1': networkmannername, 'key2': NULL},
    {'report': 'client', 'key1': client::VARCHAR, 'key2': NULL},
    {'report': 'devicetype', 'key1': devicetype::VARCHAR, 'key2': NULL},
    {'report': 'adplatformproviderid', 'key1': adplatformproviderid::VARCHAR, 'key2': NULL}
  ], recursive := true)
  FROM bid_events
) e
GROUP BY day, report, key1, key2
