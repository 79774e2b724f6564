"""Built-in queries: functions that take a session and an input directory and return a DataFrame.

Queries that write output return the data as read back from storage. Tables and reports are written
to `output_dir`, which defaults to a scratch directory deleted when the application exits. Where a
query has a `<NAME>_SQL` constant, it holds the equivalent DuckDB SQL, and the tests compare the two
results.
"""
