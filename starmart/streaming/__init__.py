"""Structured Streaming jobs that keep warehouse tables current.

Each job reads a source as a file stream and merges every micro-batch into
versioned warehouse tables from ``foreachBatch``.  Every committed version is
tagged with its micro-batch id, so a batch replayed after a restart is
recognised and skipped: results never double, whatever the stop point.
"""
