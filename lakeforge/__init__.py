"""lakeforge: PySpark jobs for retail-customer and market-feed ETL.

Subpackages: ``sources`` (readers and parsers), ``functions`` (column
expressions), ``operators`` (DataFrame operators), ``plans`` (the jobs),
``streaming`` (Structured Streaming jobs) and ``sinks`` (writers and tables).
Run a job from the command line with ``python -m lakeforge <module>.<job>``.
"""

__version__ = "0.1.0"
