"""Batch jobs: staging, the star schema, the vault, the mart and the reports."""
