"""Level-2 order-book analytics on Spark.

From landed feed frames or a keyed level log, ``ladderflow`` rebuilds every
market's current book and derives best bid and offer, midpoint, spread,
depth bands, depth curves, binned depth and dashboard ladders, with data
checks alongside. Operators are DataFrame transformations over all markets
at once and are shared by batch jobs and Structured Streaming.
"""
