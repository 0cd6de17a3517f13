"""End-to-end sync pipelines, dry runs and individual pipeline steps."""
