"""Text operators for preparing training corpora on Spark.

Every operator takes DataFrames and returns DataFrames.  Text columns may be
null, rows may repeat and tables may be empty; each module states what the
result then is.  Columns that an operator does not name are ignored (or
carried along unchanged where a filter returns whole rows).
"""
