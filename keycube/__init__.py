"""keycube: event-log metric cubes and keyed collections on Spark DataFrames.

Two halves share one package:

* the metrics engine turns raw tab-separated game-log lines into typed
  records, enriches them from the client file and rolls them up into exact
  distinct-user, order and revenue cells over mask-defined grouping sets,
  per day and for all time, in batch or with Structured Streaming;
* the keyspace library treats strings, hashes, lists, sets and sorted sets
  as rows of one element table, with glob key selection, rank and score
  slices, and merges of a command log into a snapshot.

Everything runs as Spark DataFrame plans; see ``keycube.plans`` for the
end-to-end jobs.
"""

__all__ = ["session"]
