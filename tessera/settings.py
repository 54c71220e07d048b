"""One settings object for paths, database names, zones and the load time."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tessera import runtime


def utc_instant(at: datetime) -> Column:
    """A timestamp literal; a datetime without a zone is taken as UTC, wherever the program runs."""
    return F.lit(at if at.tzinfo else at.replace(tzinfo=timezone.utc)).cast("timestamp")


@dataclass(frozen=True)
class Settings:
    """Configuration shared by the Bronze loads and the Silver models.

    ``warehouse_root`` gives the storage folder of the two databases; when it
    is None the catalog's default location is used. ``run_ts`` is the load
    time stamped on every row; None means the time the query runs.
    """

    landing_root: str | None = None
    bronze_db: str = "bronze"
    silver_db: str = "silver"
    warehouse_root: str | None = None
    table_format: str = "parquet"
    local_zone: str = "America/Chicago"
    calendar_start: date = date(2018, 1, 1)
    calendar_end: date = date(2026, 12, 31)
    run_ts: datetime | None = None
    overwrite: bool = False
    broadcast_max_rows: int = 200_000
    upsert_buckets: int = 16
    stream_state_partitions: int | None = None  # None: one state partition per core
    extra: dict = field(default_factory=dict)

    def bronze(self, table: str) -> str:
        return f"{self.bronze_db}.{table}"

    def silver(self, table: str) -> str:
        return f"{self.silver_db}.{table}"

    def load_time(self) -> Column:
        """The load time as a timestamp column, the same on every row."""
        if self.run_ts is None:
            return F.current_timestamp()
        return utc_instant(self.run_ts)

    def with_(self, **changes) -> "Settings":
        return replace(self, **changes)

    def ensure_databases(self, spark: SparkSession) -> None:
        """Create both databases if missing, under ``warehouse_root`` if set."""
        for db in (self.bronze_db, self.silver_db):
            if self.warehouse_root:
                location = f"{self.warehouse_root.rstrip('/')}/{db}.db"
                spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")
            else:
                spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "run", **kwargs) -> "Settings":
        """Settings for a new, empty pair of databases in the shared work folder.

        The folder is the cluster's ``spark.checkpoint.dir``, so every executor
        can read what another wrote.
        """
        tag = f"{label}_{uuid.uuid4().hex[:10]}"
        root = runtime.work_folder(spark, tag)
        kwargs.setdefault("warehouse_root", f"{root}/warehouse")
        kwargs.setdefault("landing_root", f"{root}/landing")
        settings = cls(bronze_db=f"bronze_{tag}", silver_db=f"silver_{tag}", **kwargs)
        settings.ensure_databases(spark)
        return settings
