"""DataFrame transforms. Each works on batch and on streaming DataFrames unless it says otherwise."""
