"""kinoscope: weekly film-catalog analytics on Spark.

The package turns landed broadcaster listings, film-database search responses,
crawled film pages and users' paged feeds into rated, personalised weekly film
reports, and keeps a cumulative film history.

Layout:

- ``functions``: ``Column -> Column`` expressions (title cleaning, keys, dates, JSON-LD).
- ``sources``: readers and writers of landed tables, history snapshots and exports.
- ``operators``: ``DataFrame -> DataFrame`` building blocks (catalog, enrichment,
  history, personalisation, reports, ranking).
- ``plans``: runnable jobs of ``(spark, data_dir)`` that read the landed tables.
- ``streaming``: incremental versions of the ingest and novelty jobs.
"""

__all__ = ["session"]
