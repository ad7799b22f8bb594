"""Reading the raw extracts and storing layered tables."""

from refinery.sources.feeds import (
    FEED_A_SCHEMA,
    FEED_B_SCHEMA,
    FLAGS_SCHEMA,
    RATES_SCHEMA,
    SourceSpec,
    Inputs,
    read_inputs,
    read_source,
    with_row_key,
)
from refinery.sources.storage import TableStore, export_csv, read_csv_export, shared_root

__all__ = [
    "FEED_A_SCHEMA",
    "FEED_B_SCHEMA",
    "FLAGS_SCHEMA",
    "RATES_SCHEMA",
    "SourceSpec",
    "Inputs",
    "read_inputs",
    "read_source",
    "with_row_key",
    "TableStore",
    "export_csv",
    "read_csv_export",
    "shared_root",
]
