"""Output sinks. All writes are idempotent: reruns leave no duplicate or stale rows."""
