"""Scans of the landed tables and documents, and the job's own table storage."""
