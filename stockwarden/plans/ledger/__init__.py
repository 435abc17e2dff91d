"""The audit ledger: reconciliation, statements, approximate analytics and archiving."""
