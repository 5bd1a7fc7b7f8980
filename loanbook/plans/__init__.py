"""Multi-step pipelines that read one snapshot of the loan book and publish results together."""
