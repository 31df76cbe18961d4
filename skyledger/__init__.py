"""skyledger: airline traffic and on-time analytics on Apache Spark.

The library ingests raw on-time and ticket-coupon file lines, ranks airports by
traffic, ranks carriers and destinations by mean delay, finds the least-delayed
two-leg itinerary for every date and route, publishes results as partitioned
tables for lookup, and keeps rankings current as new files land.

Every job is a composition of DataFrame operations; nothing is collected to the
driver except scalars used to steer iterative algorithms.
"""

__version__ = "0.1.0"
