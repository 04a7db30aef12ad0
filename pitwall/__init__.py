"""pitwall: motor-racing analytics on Spark.

Landed feeds (calendar, race and qualifying classifications, lap timing,
trackside weather, airports) become cleaned season tables, and every
analysis over them is a DataFrame transformation that Spark plans, shuffles
and runs across any number of seasons.

Layout:

* ``pitwall.sources``   declared schemas, feed readers, table stores
* ``pitwall.functions`` Column expressions (durations, distances, labels)
* ``pitwall.operators`` DataFrame -> DataFrame transformations
* ``pitwall.plans``     jobs over a landed-feed folder, one per report
* ``pitwall.streaming`` Structured Streaming versions of the live views
"""

__version__ = "0.1.0"
