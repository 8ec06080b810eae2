"""Models trained on portfolio and transaction data."""
