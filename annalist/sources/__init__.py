"""Sources and sinks: request grids, replayed fetches, payload shredding, landing."""
