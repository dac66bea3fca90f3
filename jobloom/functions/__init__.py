"""Row-level column expressions for parsing, normalising and classifying values."""
