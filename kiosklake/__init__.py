"""Kiosk analytics on Spark.

Turns restaurant self-service kiosk data (nested order documents, kiosk
events, device telemetry, menus and loyalty accounts) into deduplicated
dimension and fact tables, loads them incrementally in batch or with
Structured Streaming, and builds reports, feature tables, fuzzy menu
matching and data-quality checks on top.  Every job is a composition of
DataFrame transforms so that Catalyst plans it and the work spreads over the
cluster.
"""

__version__ = "0.1.0"
