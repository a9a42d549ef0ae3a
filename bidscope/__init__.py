"""bidscope: advertising-log analytics on Spark.

Turns raw ad-bidding logs into typed tables, reports the bidding funnel by
place, carrier, network, device, app and channel, tags events, links device
ids into audience profiles and maps coordinates to business areas.  Every
operation is a function from DataFrames to DataFrames built from Spark's
built-in expressions, so Catalyst and Tungsten plan and run the work.
"""

__version__ = "0.1.0"
