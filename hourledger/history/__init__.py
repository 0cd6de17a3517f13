"""Batch jobs over the change feeds, which may contain late-arriving and duplicate rows."""
