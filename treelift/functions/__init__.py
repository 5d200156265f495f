"""Column expressions: strict date parsing, scalar transforms and the UDF surface."""
