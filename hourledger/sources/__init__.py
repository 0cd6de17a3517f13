"""Readers for landed tables, the relational source and the record store's pages."""
