"""Streaming jobs that incrementally update tables as files arrive in a data directory.

Each job processes the files added since its last run with the same ``output``, updates its tables
and returns the main one. Progress is checkpointed in ``<output>/checkpoint`` and every write is
keyed by micro-batch id, so a job can be safely stopped and restarted at any point.

No job uses watermarks or the streaming state store, so late events are never dropped. State is
persisted in sorted tables, and each micro-batch reads only the key ranges it affects.
"""
