"""Bus GPS breadcrumbs on Spark: collect, ingest, clean, load and audit.

Subpackages: ``functions`` (column expressions), ``operators`` (trip window,
rules, ordering, joins), ``sources`` and ``sinks`` (I/O), ``plans`` (the jobs)
and ``streaming`` (Structured Streaming ingest).
"""
