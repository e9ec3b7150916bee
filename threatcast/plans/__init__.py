"""End-to-end plans composed from the operators: blacklists and backtests."""
