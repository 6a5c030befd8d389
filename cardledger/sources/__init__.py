"""Where data comes from and goes to: received report tables, raw files,
the stored ledger and a JDBC target."""
