"""Hospital bed-capacity analytics on Apache Spark.

Ingests daily bed returns, city weather and weekly search interest to produce a star schema, data
quality checks, dashboard views, reports, streaming tables and forecasts.

A *trust* is a hospital organisation. *ga* stands for general and acute beds, *cc* for critical
care. A *trust-day* holds all metrics reported by one organisation for one date.
"""

__version__ = "0.1.0"
