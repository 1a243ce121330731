"""Multi-step pipelines: loading deal files, merging into exports, and publishing tables and reports."""
