"""DataFrame operators: selection, validation, upsert, k-NN, cells and results."""
