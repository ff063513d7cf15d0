"""Input tables, CSV exports, the appointment ledger store and warehouse storage."""
