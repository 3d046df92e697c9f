"""shelfwise: retail demand and inventory analytics on Apache Spark.

The package turns raw point-of-sale rows and stock-validity intervals into a
star schema, analytics views, daily demand features, 7-day demand forecasts,
reorder plans and prioritised recommendations.  Every step is a DataFrame
transformation that Spark plans and distributes; see README.md for the map of
jobs and how to run them.
"""

__version__ = "0.1.0"
