"""The enrichment job: full and checkpointed runs, incremental refresh, validation and sizing."""
