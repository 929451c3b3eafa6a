"""Structured Streaming versions of the landing manifest, the model fact,
the yearly means and the not-null check counts.

Every stream keeps a checkpoint, so a stopped query restarts where it left
off: input files already committed are never read again and results are
rewritten idempotently per micro-batch.
"""

from hazelake.streaming.streams import (
    run_available,
    start_fact_append,
    start_landing_manifest,
    start_quality_counts,
    start_yearly_means,
    stream_table,
)

__all__ = [
    "run_available",
    "start_fact_append",
    "start_landing_manifest",
    "start_quality_counts",
    "start_yearly_means",
    "stream_table",
]
