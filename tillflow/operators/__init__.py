"""DataFrame operators: parsing, validation, deduplication, metrics, CDC and ledger."""
