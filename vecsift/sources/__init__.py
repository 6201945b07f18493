"""Sources and sinks: the item archive, named tables and the versioned vector index."""
