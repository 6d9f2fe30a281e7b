"""Structured Streaming jobs that keep a warehouse up to date.

Readings can arrive weeks late and must still be processed, so no job uses a watermark. Row-level
state is stored in warehouse tables rather than in the state store, and each micro-batch reads
only the data it affects. Every step is idempotent: results don't depend on batch boundaries,
batch replays or restarts.

Each ``start_*`` function returns its running query. By default the query processes all available
data and stops, which suits scheduled runs; given the trigger interval ``every``, it keeps running.
"""
