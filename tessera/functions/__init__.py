"""Scalar column helpers, all built from Spark's own expressions."""

from tessera.functions.columns import *
