"""Storage layer: versioned datasets, scratch tables and the CSV dialect."""
