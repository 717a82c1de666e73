"""Data-quality and reconciliation jobs for monthly insurance ledger audits, on Spark.

Ledger sheets arrive as text cells. The jobs stage them, check rows against
rules, lists, exemptions and master tables, find duplicates and sequence gaps,
compare this month's extract with last month's, reconcile amounts and write
monthly reports together with findings that point to the offending cell.
"""

__version__ = "0.1.0"
