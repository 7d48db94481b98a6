"""Build an auditable history on Spark from full snapshots of records that have no id."""
