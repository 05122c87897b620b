"""factorlens: a Spark-native share screener.

It extracts tables from already-fetched web pages, reshapes them into typed
membership, statement and snapshot tables, picks the latest record per
company, computes valuation measures, combines tie-aware factor ranks into a
shortlist, re-ranks that shortlist by weighted analyst ratings and publishes
the result.  Every step is a DataFrame-to-DataFrame function.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
