"""Models for imputing missing source values, repairing destination keys and forecasting."""
