"""Data quality audits for the source, the destination, destination scans and the write log."""
