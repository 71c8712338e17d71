"""Machine learning models trained on the stock data."""
