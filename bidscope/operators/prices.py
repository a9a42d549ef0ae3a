"""What bids pay and how often they win, learned from the auctions of the log.

An auction is a billed request with a bid.  A won one shows the price that had
to be beaten; a lost one only that it was higher than the bid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHANNEL = "adplatformproviderid"
# Wins that the wider average counts for when the average of a few wins is drawn towards it.
PRIOR_WINS = 20


def auctions(log: DataFrame) -> DataFrame:
    """The events in which a bid was placed."""
    return log.where("requestmode = 1 AND iseffective = 1 AND isbilling = 1 AND isbid = 1")


def _band(price: Column) -> Column:
    """Bids between two powers of 2 form a band; null for what is no price."""
    return F.when((price > 0) & (price < float("inf")), F.floor(F.log2(price)))


def forecast_win_price(log: DataFrame) -> DataFrame:
    """``(sessionid, bidprice, forecast)`` for every bid of the last day, from the wins of earlier days.

    The price is a regression through the origin on the bid: the share of its
    bid that a win pays, fitted by band of bids and then by channel within the
    band.  Each is drawn towards the wider one, so a rare channel follows its
    band and a rare band all bids.  A bid that is no positive number gets the
    average price of earlier wins, or 0 where nothing was won.  Without earlier
    wins a bid is expected to pay itself.
    """
    bids = auctions(log).where(F.col("requestdate").isNotNull()).select(
        "sessionid", "requestdate", "bidprice", "winprice", "iswin", CHANNEL, _band(F.col("bidprice")).alias("band"))
    last = bids.agg(F.substring(F.max("requestdate"), 1, 10)).first()[0]
    day = F.substring("requestdate", 1, 10)
    priced = (F.col("winprice") >= 0) & (F.col("winprice") < float("inf"))
    wins = bids.where((F.col("iswin") == 1) & (day < F.lit(last)) & priced)
    sums = [F.sum("winprice").alias("paid"), F.sum("bidprice").alias("bid"), F.count(F.lit(1)).alias("n")]
    every = wins.where("band IS NOT NULL").agg(*sums).first()
    overall = every.paid / every.bid if every.n else 1.0
    mean_price = wins.agg(F.avg("winprice")).first()[0] or 0.0

    def drawn(to: Column) -> Column:
        mean_bid = F.col("bid") / F.col("n")
        return (F.col("paid") + PRIOR_WINS * mean_bid * to) / (F.col("bid") + PRIOR_WINS * mean_bid)

    per_channel = wins.where("band IS NOT NULL").groupBy("band", CHANNEL).agg(*sums)
    per_band = per_channel.groupBy("band").agg(*[F.sum(c).alias(c) for c in ("paid", "bid", "n")]).select(
        "band", drawn(F.lit(overall)).alias("band_share"))
    shares = per_channel.join(per_band, "band").select("band", CHANNEL, drawn(F.col("band_share")).alias("share"))
    # At most some 2,000 bands of a double, and one row per band and channel: side tables of the bids.
    forecast = F.coalesce("share", "band_share", F.lit(overall)) * F.col("bidprice")
    return bids.where(day == F.lit(last)).join(per_band, "band", "left").join(shares, ["band", CHANNEL], "left").select(
        "sessionid", "bidprice", F.when(F.col("band").isNull(), F.lit(mean_price)).otherwise(forecast).alias("forecast"))


def win_rate_by_bid(log: DataFrame) -> DataFrame:
    """``(adplatformproviderid, price, wins, contested, winrate)``: how often a bid of ``price`` would win.

    The product-limit estimate of survival analysis: an auction is contested at
    every price up to the one it was won at, or the bid it was lost with, and
    the chance that a price stays unbeaten shrinks by the share of wins there.
    Auctions are summed per price first, so a hot channel is as long as its
    list of prices.
    """
    won = F.col("iswin") == 1
    prices = auctions(log).groupBy(CHANNEL, F.when(won, F.col("winprice")).otherwise(F.col("bidprice")).alias("price")).agg(
        F.count_if(won).alias("wins"), F.count(F.lit(1)).alias("n"))
    falling = Window.partitionBy(CHANNEL).orderBy(F.col("price").desc())
    contested = prices.withColumn("contested", F.sum("n").over(falling)).where("wins > 0")
    rising = Window.partitionBy(CHANNEL).orderBy("price")
    # Logarithms add up where probabilities multiply; ln(0) is null in Spark, so a certain win is marked.
    kept = 1 - F.col("wins") / F.col("contested")
    sure = F.max(F.col("wins") == F.col("contested")).over(rising)
    return contested.select(
        CHANNEL, "price", "wins", "contested",
        F.when(sure, 1.0).otherwise(-F.expm1(F.sum(F.log(kept)).over(rising))).alias("winrate"))
