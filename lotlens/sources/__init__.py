"""Table sources, schemas, department routing and sinks."""
