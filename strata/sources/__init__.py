"""Readers, manifest ingestion, the catalog table sink and row sampling."""

from strata.sources.catalog import write_checked_table, write_table
from strata.sources.files import read_bar_files, read_typed_csv, read_with_lineage
from strata.sources.manifest import Manifest, SourceEntry, ingest, load, load_counts, require_non_empty
from strata.sources.sampling import labelled_samples, sample_rows

__all__ = [
    "Manifest",
    "SourceEntry",
    "ingest",
    "labelled_samples",
    "load",
    "load_counts",
    "read_bar_files",
    "read_typed_csv",
    "read_with_lineage",
    "require_non_empty",
    "sample_rows",
    "write_checked_table",
    "write_table",
]
