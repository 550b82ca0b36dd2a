"""Structured Streaming forms of the jobs: restartable queries over file or
Kafka sources, keyed state, and idempotent sinks."""
