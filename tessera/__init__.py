"""Commerce warehouse on Apache Spark.

Loads ERP exports (headerless CSV described by Common Data Model metadata)
into typed Bronze tables, cleanses and keys them into Silver dimensions and
facts, and derives reports, data-quality checks and incremental loads from
them. Everything runs as Spark DataFrame / SQL jobs.
"""

from tessera.settings import Settings

__all__ = ["Settings"]
