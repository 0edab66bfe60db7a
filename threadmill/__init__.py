"""Forum-post analytics on Spark: ingest, clean, enrich and search posts.

The library is a set of ``Column -> Column`` and ``DataFrame -> DataFrame``
functions (``functions`` and ``operators``), readers and writers for the
bronze, silver and gold layers (``sources``), Structured Streaming versions
of the row-local jobs (``streaming``) and end-to-end jobs that take a folder
of input tables (``plans``).
"""

__version__ = "0.1.0"
