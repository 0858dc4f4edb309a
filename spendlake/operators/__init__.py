"""Table-level transforms: ingest, star schema, quality, sketches, graphs, band joins."""
