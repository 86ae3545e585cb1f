"""reelhouse: layered viewing-event pipelines and analytics on Apache Spark.

Raw landing records become an append-only Bronze event log with lineage, a
cleaned and deduplicated Silver log, and a per-user, per-day Gold feature
table.  Every operator is a DataFrame-to-DataFrame function built from Spark's
own column expressions, windows, joins and aggregates, so Catalyst plans and
distributes the work; I/O lives at the edges in ``sources`` and ``plans``.

Subpackages
-----------
functions   column expressions shared by the operators (time parsing, shares, JSON field reads)
sources     table scans, landing-record parsing, atomic snapshots and the high-water-mark store
operators   DataFrame transformations: deduplication, features, activity, titles, quality, governance
plans       jobs that read tables by path, run operators and write layers (one per documented query)
streaming   Structured Streaming ingestion, change feeds and continuously updated aggregates
"""

__version__ = "0.1.0"
