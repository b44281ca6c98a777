"""Film cost history jobs: the audit log and reports derived from the change feed."""
