"""Sales warehouse and appointment ledger for appointment-based service businesses, on Spark.

Sub-packages:

* ``functions``  column expressions (parsing, text repair, keys)
* ``operators``  DataFrame -> DataFrame steps (typing, staging, dimensions, facts, checks, reports)
* ``sources``    input tables, CSV exports, the ledger store and warehouse storage
* ``plans``      end-to-end jobs (warehouse refresh, ledger sync) and their table-reading entry points
* ``streaming``  Structured Streaming versions of the loads
"""
