"""Retail-panel price checks on Spark.

Shops report sales and audit records per item and period. This package turns
those records into comparable prices and volumes, enriches them with
descriptions, product attributes, sample membership and benchmark price
ranges, weights them up to market estimates, and writes the result as
partitioned tables. Every step is a ``DataFrame -> DataFrame`` transform made
of Spark built-ins, so Catalyst plans the whole job and nothing passes through
the driver.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
