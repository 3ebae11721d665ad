"""panelhouse: a Spark-native warehouse and analytics library for panel data.

The panel is measures by entity (country or aggregate region), category
(religion), year and source, merged from several overlapping landed inputs:
published figures, projection sheets, share sheets with population rows,
paged indicator replies, paged country metadata, movement estimates and survey
microdata.  The library loads them into a seven-table star schema with
repeatable upserts and data-quality checks, then computes shares, change
between periods, crossovers, rankings, milestones and dashboard datasets.

Layout:
    functions/  Column-level helpers (exact rounding, parsing, text, rule sets)
    operators/  DataFrame-level operators (merge, reshape, joins, aggregates)
    sources/    landed inputs, staging, extracts and file-system helpers
    plans/      the load jobs, the warehouse build and the named analyses
    streaming/  the incremental survey load on Structured Streaming
"""

__version__ = "0.1.0"
