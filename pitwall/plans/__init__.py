"""Jobs over a landed-feed folder: each takes ``(spark, root)`` and returns a DataFrame."""
