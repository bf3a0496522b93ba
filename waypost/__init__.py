"""Flight-delay modelling and geotagged-post analytics on Apache Spark.

The package is layered, and each layer depends only on those listed above it:

* ``functions``: column expressions.
* ``sources``: readers, writers and stored tables.
* ``operators``: DataFrame transformations.
* ``plans``: batch jobs and reports composed from the operators.
* ``streaming``: Structured Streaming jobs that consume a live feed.
"""

__version__ = "0.1.0"
