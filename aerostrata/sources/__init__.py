"""Readers, decoders and writers for the profile tables and files."""

from aerostrata.sources.tables import (distinct_samples, raw_samples,
                                       read_table, samples)

__all__ = ["distinct_samples", "raw_samples", "read_table", "samples"]
