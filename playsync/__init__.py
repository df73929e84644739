"""Playback-state reconciliation across replicated media catalogues, on Spark.

Each media server (a replica) keeps its own catalogue and its own record of
what a user played.  The jobs in this package read stored catalogues, landed
scan pages, call logs and webhook requests, match the same movie or episode
across the servers of one account, pick the most recently played record, and
produce the writes each server needs, together with cursors, an audit log and
operational statistics.  Everything is a DataFrame transformation, so one job
covers every account and server at once.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
