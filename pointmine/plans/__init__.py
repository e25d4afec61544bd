"""Jobs: named queries that read the input tables from a folder and return
their result DataFrame.  Each takes (spark, folder) plus keyword parameters."""
