"""Row-level expressions, written as Spark SQL strings.

Feature tables have hundreds of derived columns. SQL strings for a whole feature group can go in one `selectExpr`, which
is about ten times faster to build than the equivalent `Column` objects. Column names must be plain identifiers.
"""
