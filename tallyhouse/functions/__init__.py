"""Column expressions for numbers, timestamps, text, deterministic random sampling and tail probabilities."""
