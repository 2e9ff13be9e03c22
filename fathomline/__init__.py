"""fathomline: maritime fleet analytics on Apache Spark.

Cleans and profiles vessel position broadcasts, monthly fuel reports, hourly
sea-state responses and vessel identity pages; matches positions to sea
conditions in space and time; fits a log-linear fuel and CO2 model; and picks
the best route and fuel for whole tables of operating contexts.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
built-in column expressions, so Catalyst can prune, push down and plan it.
"""

__version__ = "0.1.0"
