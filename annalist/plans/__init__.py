"""Jobs composed from the operators: the warehouse, the batch run and query entry points."""
