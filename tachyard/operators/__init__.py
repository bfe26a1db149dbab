"""``DataFrame -> DataFrame`` building blocks.  Each works on batch and, where
Spark allows the operation on a stream, on streaming DataFrames too."""
