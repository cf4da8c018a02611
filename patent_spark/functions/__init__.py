"""Column expressions: ids, names, places, labels and tokens."""
