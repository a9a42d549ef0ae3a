-- Events per province and city.
SELECT count(*) AS ct, provincename, cityname FROM bid_events GROUP BY provincename, cityname
