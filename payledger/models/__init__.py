"""Models of sender and wallet behaviour, fitted on the ledger."""
