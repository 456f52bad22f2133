"""Column-level functions: times, identifiers, pressures and the record walk."""
