"""Bronze loads: one loader driven by a catalog of the fifteen ERP entities.

Each load reads an entity's CSV files from the landing root with the schema
of its definition and the dialect of its manifest, optionally stamps the
load time in ``injested_timestamp`` (the column name the downstream tables
expect), and writes the Bronze table. "Create" loads fail when the table
exists unless the run asks for an overwrite; "overwrite" loads replace it.
Parsing is a single map-only pass: no shuffle, no schema inference.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tessera import sinks
from tessera.settings import Settings
from tessera.sources.cdm import CdmEntity, scan_entity

STAMP_COLUMN = "injested_timestamp"


@dataclass(frozen=True)
class BronzeLoad:
    entity: CdmEntity
    table: str
    stamp: bool
    create: bool


def _load(name: str, area: str, table: str, create: bool, pattern: str | None = "*.csv") -> BronzeLoad:
    return BronzeLoad(CdmEntity(name, area, name, pattern), table, stamp=create, create=create)


# The ERP entities, their subject area and Bronze table. Sales loads are
# unstamped overwrites; all others are stamped creates. Workers are read by
# folder, the others by a *.csv pattern.
BRONZE_LOADS: dict[str, BronzeLoad] = {
    load.entity.name: load
    for load in [
        _load("Parties", "Purchase", "parties", True),
        _load("PartyAddress", "Purchase", "partyaddress", True),
        _load("PurchCategory", "Purchase", "purchcategory", True),
        _load("PurchContracts", "Purchase", "purchcontracts", True),
        _load("PurchItem", "Purchase", "purchitem", True),
        _load("PurchaseOrder", "Purchase", "purchaseorders", True),
        _load("VendTable", "Purchase", "venditems", True),
        _load("CustTable", "Sales", "custtable", False),
        _load("PaymentTypes", "Sales", "paymenttypes", False),
        _load("PromoTable", "Sales", "promotable", False),
        _load("SalesOrderLine", "Sales", "salesorderline", False),
        _load("CostCenter", "Others", "costcenter", True),
        _load("Currency", "Others", "currency", True),
        _load("FiscalPeriod", "Others", "fiscalperiod", True),
        _load("WorkerTable", "Hr", "workertable", True, pattern=None),
    ]
}


def load_entity(
    spark: SparkSession, s: Settings, entity: str, overwrite: bool | None = None, counts: sinks.RowCounts | None = None
) -> str:
    """Load one entity from ``s.landing_root`` into its Bronze table; returns the table name."""
    if s.landing_root is None:
        raise ValueError("Settings.landing_root is not set")
    try:
        load = BRONZE_LOADS[entity]
    except KeyError:
        raise KeyError(f"unknown entity {entity!r}; known: {sorted(BRONZE_LOADS)}") from None
    df = scan_entity(spark, s.landing_root, load.entity)
    if load.stamp:
        df = df.withColumn(STAMP_COLUMN, s.load_time())
    name = s.bronze(load.table)
    df = counts.watch(df, name) if counts else df
    replace = s.overwrite if overwrite is None else overwrite
    if load.create and not replace:
        sinks.sink_create(df, name, s.table_format)
    else:
        sinks.sink_overwrite(df, name, s.table_format)
    return name
