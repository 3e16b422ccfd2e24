"""Reports kept current from a stream of input files.

Built from Structured Streaming's own operators, each restart-safe through
its checkpoint in the shared folder:

* the Parquet file sink, exactly once, for ingested rows and alerts;
* a table of the distinct values seen, for exact distinct counts: each batch
  adds the values that earlier ones lack, and counting them gives the exact
  count (a streaming aggregation cannot count distinct);
* an update-mode aggregation for the other metrics, whose changed groups
  are written per micro-batch to a changelog with dynamic partition
  overwrite, so a replayed batch replaces its own rows.

A view merges what the queries wrote: the latest changelog row per group
and the count of distinct values per group.
"""
