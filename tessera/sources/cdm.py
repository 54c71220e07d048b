"""Common Data Model folders: entity definitions, manifests and CSV data.

A CDM folder holds, per subject area, a manifest ``<Area>.manifest.cdm.json``
declaring each entity's CSV dialect, one definition ``<Entity>.cdm.json`` per
entity listing its attributes in column order, and headerless CSV data files.
The metadata documents are tiny and are read with Spark so that they can live
on any Hadoop file system; the data is read by Spark's CSV source with the
declared schema, so no inference pass is made.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CDM data formats with a typed mapping; every other format (Decimal, Double,
# Int32, Boolean, Guid, ...) is read as text. The lookup is case-sensitive.
CDM_TYPES = {
    "String": T.StringType(),
    "Int64": T.LongType(),
    "DateTime": T.TimestampType(),
}


# JSON shapes of the two metadata documents, declared so reading them needs
# no schema-inference pass. Unknown fields are ignored.
DEFINITION_SCHEMA = T.StructType([
    T.StructField("definitions", T.ArrayType(T.StructType([
        T.StructField("entityName", T.StringType()),
        T.StructField("hasAttributes", T.ArrayType(T.StructType([
            T.StructField("name", T.StringType()),
            T.StructField("dataFormat", T.StringType()),
        ]))),
    ]))),
])

MANIFEST_SCHEMA = T.StructType([
    T.StructField("entities", T.ArrayType(T.StructType([
        T.StructField("entityName", T.StringType()),
        T.StructField("dataPartitionPatterns", T.ArrayType(T.StructType([
            T.StructField("exhibitsTraits", T.ArrayType(T.StructType([
                T.StructField("arguments", T.ArrayType(T.StructType([
                    T.StructField("name", T.StringType()),
                    T.StructField("value", T.StringType()),
                ]))),
            ]))),
        ]))),
    ]))),
])


class CdmMetadataError(ValueError):
    """A definition or manifest lacks what a load needs."""


def readable_separator(newline: str | None) -> bool:
    return newline == "\r\n" or len(newline or "") == 1


@dataclass(frozen=True)
class Dialect:
    """CSV dialect of one entity as its manifest declares it."""

    delimiter: str = ","
    escape: str = '"'
    newline: str = "\n"

    def reader_options(self) -> dict[str, str]:
        if not readable_separator(self.newline):
            raise CdmMetadataError(f"records separated by {self.newline!r} cannot be read: declare one character or CRLF")
        # Other line breaks than the declared one are text, so the separator is always set.
        return {"sep": self.delimiter, "escape": self.escape, "lineSep": self.newline, "header": "false"}

    def writer_options(self) -> dict[str, str]:
        return self.reader_options()


def schema_from_definition(spark: SparkSession, definition_path: str) -> T.StructType:
    """Ordered, all-nullable schema from an entity definition document.

    Only the first definition is consulted, as the export writes one.
    """
    doc = spark.read.schema(DEFINITION_SCHEMA).option("multiLine", "true").json(definition_path)
    attrs = (
        doc.select(F.posexplode(F.col("definitions")[0]["hasAttributes"]).alias("pos", "a"))
        .select("pos", F.col("a.name").alias("name"), F.col("a.dataFormat").alias("fmt"))
        .orderBy("pos")
        .collect()
    )
    if not attrs:
        raise CdmMetadataError(f"{definition_path}: the first definition has no attributes")
    fields = []
    for row in attrs:
        if not row["name"]:
            raise CdmMetadataError(f"{definition_path}: attribute {row['pos']} has no name")
        fields.append(T.StructField(row["name"], CDM_TYPES.get(row["fmt"], T.StringType()), True))
    return T.StructType(fields)


def dialect_from_manifest(spark: SparkSession, manifest_path: str, entity: str) -> Dialect:
    """The CSV dialect a manifest declares for ``entity``.

    Reads the first trait of the entity's first partition pattern; the
    arguments ``delimiter``, ``escape`` and ``newline`` override the defaults
    (comma, double quote, LF) and any other argument is ignored.
    """
    doc = spark.read.schema(MANIFEST_SCHEMA).option("multiLine", "true").json(manifest_path)
    entry = doc.select(F.explode("entities").alias("e")).where(F.col("e.entityName") == entity)
    rows = entry.select(
        F.explode_outer(F.col("e.dataPartitionPatterns")[0]["exhibitsTraits"][0]["arguments"]).alias("arg")
    ).collect()
    if not rows:
        raise CdmMetadataError(f"{manifest_path}: entity {entity!r} is not declared")
    defaults = Dialect()
    declared = {r["arg"]["name"]: r["arg"]["value"] for r in rows if r["arg"] is not None}
    if not readable_separator(declared.get("newline", defaults.newline)):
        raise CdmMetadataError(f"{manifest_path}: records of {entity!r} are separated by {declared['newline']!r}; one character or CRLF can be read")
    return Dialect(
        delimiter=declared.get("delimiter", defaults.delimiter),
        escape=declared.get("escape", defaults.escape),
        newline=declared.get("newline", defaults.newline),
    )


def read_cdm_csv(
    spark: SparkSession,
    data_path: str | list[str],
    schema: T.StructType,
    dialect: Dialect = Dialect(),
    **options: str,
) -> DataFrame:
    """Headerless CSV bound to ``schema`` by position, in the given dialect.

    Parsing is permissive: a field that does not parse as its type becomes
    null, a short record is padded with nulls and extra fields are dropped.
    Empty fields read as null. ``data_path`` may be a folder, a glob or a list.
    Quoted text may hold any line break but the declared separator; files whose text
    holds that one too need the option ``multiLine="true"``, which reads a file in one task.
    """
    reader = spark.read.schema(schema).options(**dialect.reader_options()).options(**options)
    return reader.csv(data_path)


def stream_cdm_csv(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    dialect: Dialect = Dialect(),
    **options: str,
) -> DataFrame:
    """The same reader as a file stream: each new file in ``folder`` is read once."""
    reader = spark.readStream.schema(schema).options(**dialect.reader_options()).options(**options)
    return reader.csv(folder)


@dataclass(frozen=True)
class CdmEntity:
    """Where an entity lives inside a landing root."""

    name: str
    area: str
    folder: str
    pattern: str | None = "*.csv"

    def area_path(self, root: str) -> str:
        return f"{root.rstrip('/')}/{self.area}"

    def definition_path(self, root: str) -> str:
        return f"{self.area_path(root)}/{self.name}.cdm.json"

    def manifest_path(self, root: str) -> str:
        return f"{self.area_path(root)}/{self.area}.manifest.cdm.json"

    def data_folder(self, root: str) -> str:
        return f"{self.area_path(root)}/{self.folder}"

    def data_path(self, root: str) -> str:
        """A glob over the data files, or the folder itself when no pattern is set."""
        folder = self.data_folder(root)
        return f"{folder}/{self.pattern}" if self.pattern else folder


def scan_entity(spark: SparkSession, root: str, entity: CdmEntity, **options: str) -> DataFrame:
    """Read an entity from a landing root with its declared schema and dialect."""
    schema = schema_from_definition(spark, entity.definition_path(root))
    dialect = dialect_from_manifest(spark, entity.manifest_path(root), entity.name)
    return read_cdm_csv(spark, entity.data_path(root), schema, dialect, **options)
