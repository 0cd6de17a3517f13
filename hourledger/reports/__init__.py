"""Financial reports on time entries, all of which reconcile with the synced totals."""
