"""Approximate aggregations using mergeable sketches, for when exact results are too expensive."""
