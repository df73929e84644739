"""DataFrame operators: ingest, matching, reconciliation, cache, cursors, delivery, stats."""
