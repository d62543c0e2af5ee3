"""docspread: wide, refreshable Spark views over tables of JSON documents.

Subpackages: ``functions`` (SQL expression builders), ``sources`` (document
tables, layouts, committed batch tables), ``operators`` (discovery, naming,
views, extracts, reshaping, skew-safe joins and ranking, graph rounds),
``plans`` (the jobs per source system) and ``streaming`` (streaming and
incremental refreshes).
"""

__version__ = "0.1.0"
