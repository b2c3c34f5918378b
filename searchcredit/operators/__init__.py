"""Table-to-table operators of the attribution, each a DataFrame function."""
