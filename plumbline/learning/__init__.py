"""Machine learning models trained on the portfolio, for cases that fixed rules don't cover."""
