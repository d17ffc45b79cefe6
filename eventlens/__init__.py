"""Event analytics on Spark: typed ingestion of raw logs, clicks and JSON messages, windowed
and keyed aggregates, click-fraud caps, unique-visitor counts, lookup enrichment, late-data
routing and connectors, all expressed as DataFrame transformations."""

__version__ = "0.1.0"
