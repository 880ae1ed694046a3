"""ngramkb: held-out n-gram probability estimation and publication on Spark.

The package turns n-gram count lines (or raw text) into a knowledge base: every
n-gram gets a held-out probability from its frequency class, and the n-grams are
published ordered by their two-word context, most probable first.

Layout:

- ``functions``  column expressions (field parsing, whitespace pieces, number text)
- ``sources``    readers and writers of corpus lines, stage files and snapshots
- ``operators``  DataFrame-to-DataFrame steps of the estimation and its analyses
- ``plans``      whole pipelines: the one-plan knowledge base and the staged flow
- ``streaming``  Structured Streaming jobs over a live feed of corpus lines
- ``jobs``       ready-to-run jobs that read named tables from a folder
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
