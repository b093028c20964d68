"""End-to-end batch pipelines, one module per data domain."""
