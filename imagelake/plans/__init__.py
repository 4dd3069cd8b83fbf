"""Jobs: compositions of operators that read tables and return DataFrames."""
