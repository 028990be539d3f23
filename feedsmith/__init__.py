"""feedsmith: PySpark jobs that turn a periodic statistical release feed into
clean entity and measurement tables.

Subpackages:

- `functions`: Column builders (period keys, value parsing, rule folding).
- `sources`: table readers, HTML anchor extraction, raw-file landing, report sinks.
- `operators`: DataFrame -> DataFrame steps of the catalog, ingest, quality,
  profiling and warehouse stages.
- `plans`: whole jobs and the named queries, each `(spark, tables_dir) -> DataFrame`.
- `streaming`: Structured Streaming ingest with idempotent micro-batch state.
"""

__version__ = "0.1.0"
