"""Training, inference, comparison and tuning of the amount and fraud models with MLlib."""
