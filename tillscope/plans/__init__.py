"""Jobs: each function takes a Spark session and the folder of landed tables
and returns the result DataFrame of one report or table.

Each job has a reference SQL text beside it (``*_SQL`` constants) that states
the same result over the landed tables in plain SQL; the tests run that text
in DuckDB and compare.
"""
