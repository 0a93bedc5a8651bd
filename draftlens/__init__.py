"""draftlens: match analytics for team-game data on Apache Spark.

The package turns crawled API responses and JSON Lines match files into a
deduplicated match corpus, flattens the nested matches into pick, ban and item
counters, keeps those counters correct as new batches arrive, and reports
champion and item statistics, synergy scores and reproducible suggestions.

Layout:

* ``sources``   -- readers and writers: tables, the match corpus, catalogs,
  key lists, API responses, text and JSON Lines exports.
* ``functions`` -- column expressions shared by the jobs (JSON checks, key
  trimming, safe ratios, seeded draw keys).
* ``operators`` -- pure ``DataFrame -> DataFrame`` building blocks: flattening,
  counters, reports, suggestions, match facts, win rates, sketches, graphs and
  learned models.
* ``plans``     -- multi-step jobs with side effects: the warehouse
  (bootstrap, batch ingest, counter merges) and the crawl pipeline.
* ``streaming`` -- Structured Streaming versions of ingest, dedup and backlog.
* ``jobs``      -- one function per named query, ``(spark, data_dir) -> DataFrame``.
"""

__all__ = ["jobs"]
