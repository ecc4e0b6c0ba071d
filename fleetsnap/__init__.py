"""fleetsnap: a Spark-native engine for metadata-driven daily snapshot ETL.

The library loads dated delimited deliveries into typed tables, gates and evolves
their schemas, keeps a repeatable daily history (rebuilding full snapshots from
delta feeds), joins snapshots into nested documents through effective-dated
lookups, runs declarative source-to-target mapping specs and checks the results.
Everything is expressed with DataFrames so Catalyst plans and distributes it.
"""

__version__ = "0.1.0"
