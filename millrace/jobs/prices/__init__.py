"""Daily closing prices: trend features and weekly returns."""
