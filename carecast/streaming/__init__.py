"""Incremental maintenance of weekly summaries and of the stored panel.

Arriving records are kept as immutable per-batch partials keyed by batch id, so
re-running a batch rewrites the same files.  After each batch only the weeks (or
resident buckets) it touched are recomputed exactly from all partials and
replaced with dynamic partition overwrite; nothing is double counted after a
restart and late rows update their week.
"""
