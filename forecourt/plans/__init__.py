"""Batch jobs for the dealership tables: layer jobs, the daily pipeline, data marts and audits."""
