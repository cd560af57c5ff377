"""End-to-end jobs: ingest, reports, and jobs over a folder of tables."""

__all__ = []
