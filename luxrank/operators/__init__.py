"""DataFrame operators of the prioritization: each takes and returns DataFrames."""
