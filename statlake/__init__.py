"""statlake: mirror published time-series directories and report on them with Spark.

The package keeps a mirror of remote files in step with their directory
listings, loads padded series files and population API snapshots into typed
DataFrames, and computes the reports built on them.  Every operator is a
``DataFrame -> DataFrame`` function, so jobs, notebooks and streams share them.

Sub-packages:

* ``functions``  column expressions (trimming, strict numbers, keys, URLs)
* ``sources``    readers: series lines, population snapshots, listings, manifests, the web
* ``sinks``      writers: object store, HTML pages, CSV export, versioned tables
* ``operators``  the relational work: yearly sums, best years, sync plans, ...
* ``plans``      whole jobs over a folder of tables, one function per query
* ``streaming``  Structured Streaming versions of the refresh and sync jobs
"""

__version__ = "0.1.0"
