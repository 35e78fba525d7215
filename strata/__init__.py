"""strata: layered (raw → clean → mart) Spark jobs for market and commerce data.

Two batch data products are built from DataFrame operators:

* ``strata.plans.market`` turns daily index bars and a volatility index into
  trend, volatility, sector-rotation and forecasting tables.
* ``strata.plans.commerce`` turns marketplace orders, items, payments and
  geography into revenue, delivery and customer-segment tables.

Shared column expressions live in ``strata.functions``, reusable DataFrame
operators (deduplication, period bars, calendar offsets, ranking, quality rules)
in ``strata.operators``, readers and writers in ``strata.sources`` and the
incremental (streaming and upsert) jobs in ``strata.streaming``.
"""

__version__ = "0.1.0"
