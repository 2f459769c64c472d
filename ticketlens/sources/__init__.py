"""Declared schemas, scans of the raw inputs and writers of the job outputs."""
