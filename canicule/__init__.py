"""canicule: heatwave detection over weather-station readings on Apache Spark.

The package turns raw station deliveries (fixed-width text files, plain or in
gzip tar archives) into typed observations, reduces them to daily maxima, finds
runs of consecutive warm days per station and reports the runs that qualify as
heatwaves.  Everything is expressed as DataFrame transformations so that
Catalyst plans the work and it runs distributed.

Layout:

* ``sources``   – readers and writers: tables, text files, archives, reports.
* ``functions`` – column expressions: cell parsing, geodesy, NaN-aware tests.
* ``operators`` – DataFrame → DataFrame steps: daily series, runs, heatwaves,
  climate statistics, data-quality checks, station metadata, learned models.
* ``plans``     – named end-to-end jobs taking ``(spark, data_dir)``.
* ``streaming`` – Structured Streaming forms of ingestion and detection.
"""

from canicule.schema import DEFAULT_CRITERIA, HeatwaveCriteria

__all__ = ["DEFAULT_CRITERIA", "HeatwaveCriteria"]
