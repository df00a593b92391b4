"""tidepool: event analytics on Spark DataFrames and Structured Streaming.

The library turns raw feeds (card payments, sales, numeric readings, cab trips,
price ticks, social posts, staff rosters, follow graphs) into alerts, running
figures and windowed reports. Every operator is a DataFrame-to-DataFrame
function built from Spark's own relational operators, so Catalyst plans it and
the same code runs on a laptop or a large cluster.
"""

__all__ = ["session"]
