"""CDM metadata and reader behaviour on small made-up landing folders."""

import json
import os

import pytest
from pyspark.sql import types as T

from tessera import Settings
from tessera.sources.cdm import (
    CdmEntity,
    CdmMetadataError,
    Dialect,
    dialect_from_manifest,
    read_cdm_csv,
    schema_from_definition,
)


def _local(path):
    return path[5:] if path.startswith("file:") else path


@pytest.fixture
def folder(spark):
    root = _local(Settings.fresh(spark, "t_cdm").landing_root)
    os.makedirs(os.path.join(root, "Others"), exist_ok=True)
    return root


def write(path, doc):
    with open(path, "w") as fh:
        fh.write(doc if isinstance(doc, str) else json.dumps(doc))


def test_types_map_and_other_formats_are_text(spark, folder):
    path = os.path.join(folder, "Others", "CostCenter.cdm.json")
    write(path, {"definitions": [{"hasAttributes": [
        {"name": "CostCenterNumber", "dataFormat": "Int64"}, {"name": "Vat", "dataFormat": "Decimal"},
        {"name": "When", "dataFormat": "DateTime"}, {"name": "Flag", "dataFormat": "boolean"},
        {"name": "Small", "dataFormat": "int64"},
    ]}]})
    schema = schema_from_definition(spark, path)
    assert [(f.name, f.dataType) for f in schema.fields] == [
        ("CostCenterNumber", T.LongType()), ("Vat", T.StringType()), ("When", T.TimestampType()),
        ("Flag", T.StringType()), ("Small", T.StringType()),
    ]
    assert all(f.nullable for f in schema.fields)


def test_dialect_defaults_and_overrides(spark, folder):
    path = os.path.join(folder, "Others", "Others.manifest.cdm.json")
    write(path, {"entities": [
        {"entityName": "A", "dataPartitionPatterns": [{"exhibitsTraits": [{"arguments": [
            {"name": "delimiter", "value": ";"}, {"name": "escape", "value": "\\\\"}, {"name": "newline", "value": "\r\n"},
            {"name": "encoding", "value": "UTF-8"}]}]}]},
        {"entityName": "B", "dataPartitionPatterns": [{"exhibitsTraits": [{"arguments": []}]}]},
    ]})
    assert dialect_from_manifest(spark, path, "A") == Dialect(";", "\\\\", "\r\n")
    assert dialect_from_manifest(spark, path, "B") == Dialect()
    with pytest.raises(CdmMetadataError, match="'Missing'"):
        dialect_from_manifest(spark, path, "Missing")


def test_definition_without_attributes_names_the_file(spark, folder):
    path = os.path.join(folder, "Others", "Empty.cdm.json")
    write(path, {"definitions": [{"hasAttributes": []}]})
    with pytest.raises(CdmMetadataError, match="Empty.cdm.json"):
        schema_from_definition(spark, path)


def test_crlf_file_with_lf_declared_keeps_the_carriage_return(spark, folder):
    data = os.path.join(folder, "Others", "X")
    os.makedirs(data, exist_ok=True)
    write(os.path.join(data, "part.csv"), "1,a\r\n2,b\r\n")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.StringType())])
    lf = sorted(tuple(r) for r in read_cdm_csv(spark, data, schema, Dialect(newline="\n")).collect())
    crlf = sorted(tuple(r) for r in read_cdm_csv(spark, data, schema, Dialect(newline="\r\n")).collect())
    assert lf == [(1, "a\r"), (2, "b\r")]
    assert crlf == [(1, "a"), (2, "b")]


def test_entity_paths():
    e = CdmEntity("CostCenter", "Others", "CostCenter")
    assert e.definition_path("/l") == "/l/Others/CostCenter.cdm.json"
    assert e.manifest_path("/l") == "/l/Others/Others.manifest.cdm.json"
    assert e.data_path("/l") == "/l/Others/CostCenter/*.csv"
    assert CdmEntity("W", "Hr", "W", None).data_path("/l") == "/l/Hr/W"
