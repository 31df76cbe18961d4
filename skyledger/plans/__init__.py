"""End-to-end jobs, each a function from input DataFrames to a result
DataFrame.  ``skyledger.queries`` binds them to tables in a folder."""
