"""Readers: CDM folders (batch and stream), raw export tables, the calendar."""
