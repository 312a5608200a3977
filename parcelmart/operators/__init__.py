"""DataFrame-level building blocks: each function takes and returns DataFrames."""
