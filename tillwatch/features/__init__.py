"""Feature sets for card transactions, composed from the generic operators."""
