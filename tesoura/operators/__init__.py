"""DataFrame -> DataFrame steps of the warehouse and the ledger."""
