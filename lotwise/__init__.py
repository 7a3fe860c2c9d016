"""lotwise: car-park operations analytics on Apache Spark.

Prices stays, reports revenue and occupancy, reconciles cash shifts, recovers
missing payments, searches and validates records, applies check-ins,
check-outs and admin changes in bulk, and keeps live dashboard figures, all as
DataFrame and Structured Streaming jobs over whole tables.
"""

__version__ = "0.1.0"
