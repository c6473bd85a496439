"""keyfold: load JSON-lines listing exports into keyed tables with Spark.

Subpackages: `sources` (framing, archive and extracted-file readers), `functions`
(column functions), `operators` (validation, projections, upsert), `plans` (the jobs),
`streaming` (the streaming job); `specs` describes the six entities and `tables` the
keyed table store.
"""
