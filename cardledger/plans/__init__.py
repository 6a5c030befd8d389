"""Import planning and the jobs that write the ledger."""
