"""Model evaluation from logged prediction scores."""
