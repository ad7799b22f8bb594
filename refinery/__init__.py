"""refinery: batch and streaming jobs that turn raw client-exposure extracts into one
enriched, capped table and answer audit and report queries on it.

Everything is expressed with the Spark DataFrame API so Catalyst plans the work:

* ``functions``  - column rules (text casts, date shape and repair, codes, bands, money rounding)
* ``sources``    - reading feeds and lookups, versioned table storage, CSV export
* ``operators``  - table transformations (conform, enrich, capped allocation, quality, reports)
* ``plans``      - the bronze load, the silver build and its incremental refresh
* ``streaming``  - Structured Streaming ingest and enrichment of arriving feed files
* ``jobs``       - ready-made jobs that take a session and an input folder
"""

CAP = 500000.0
