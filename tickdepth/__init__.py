"""tickdepth: order-book and option-Greeks analytics on Spark.

The package turns captured futures order-book snapshots, which carry
precomputed option Greeks, into analysis tables: book depth and imbalance per
price level, liquidity flow over time, Greek profiles and surfaces, depth
ladders and the signals read from them.  Everything is expressed with the
DataFrame API so that Catalyst plans it and the work is spread over a cluster.

Layout:

* ``sources``   - reading capture lines, capture CSV files, the live feed, and
                  the stored book that ingest writes.
* ``functions`` - column expressions: parsing rules, labels, ratios.
* ``operators`` - DataFrame-to-DataFrame building blocks and results.
* ``plans``     - named jobs over a folder of capture tables.
* ``streaming`` - Structured Streaming jobs over the live feed.
"""

__all__ = ["__version__"]

__version__ = "0.3.0"
