"""Card-payment screening on Spark.

Loads and validates customer files, parses the transaction topic, screens every
new purchase against its account in order (remote in-store purchases, billing zip
mismatches, credit limit), keeps an append-only ledger with account snapshots,
and reports on recent activity, in batch and as a Structured Streaming job.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
