"""crosslink: semantic record linkage between two paged, nested event catalogues on Spark.

The library ingests landed HTTP pages of two prediction-market venues, flattens and
filters their events and markets, encodes match text as vectors, links every active
market on one venue to its most similar open event on the other with an exact
distributed top-1 similarity join, and saves the resulting snapshot tables.

Everything is a DataFrame-to-DataFrame function; nothing is collected to the driver
except size-checked broadcast matrices and a handful of counts.
"""

__all__ = ["session", "tables"]
