"""spendlake: a Spark data lake for parliamentary expense-allowance claims.

Raw claim documents (JSON), the national company register (semicolon CSV)
and its legal-form lookup (Windows-1252 CSV) are typed into a Parquet layer,
turned into a star schema (an expense fact with deputy, time and company
dimensions), checked for quality, and analysed with reports, audits,
sketches, graph jobs and streaming jobs.

Layout:

- ``functions``: ``Column -> Column`` helpers (keys, parsing, calendar parts).
- ``sources``: readers for raw files and typed tables, writers and layout.
- ``operators``: table-level transforms (ingest, star schema, quality,
  sketches, graph, band joins).
- ``plans``: complete jobs over a data folder (reports, audits, refresh).
- ``streaming``: Structured Streaming jobs over arriving claims.
"""

__version__ = "0.1.0"
