"""Table-level operators of the warehouse, each a DataFrame transform."""
