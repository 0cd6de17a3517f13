"""Sinks for versioned record tables, streaming upsert tables and the store API."""
