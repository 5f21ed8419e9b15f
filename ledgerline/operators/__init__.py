"""DataFrame operators. Each takes and returns DataFrames and names columns
by argument; none knows the banking domain."""
