"""Marketplace analytics on Spark.

Loads the raw inputs of an online marketplace (orders, customers, order lines,
payments, reviews, products, sellers, geolocation points and the category
translation), cleans them into staging models that flag anomalies instead of
hiding them, builds customer, product and seller dimensions with order and item
facts, checks them, and serves business reports, dashboard queries and
profiling on top. Every operator is a plain DataFrame function, so Catalyst
plans the whole chain from the Parquet scans to the report.
"""

__version__ = "0.1.0"
