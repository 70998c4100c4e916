"""DuckDB SQL fragments shared by the reference SQL of the report queries.

Each report module keeps, beside its Spark code, a SQL text that states what the report
returns over the tables registered as views under their own names. Tests run that SQL
in DuckDB and compare it with the Spark result.
"""

# Clock hour 0..23 of Time with a non-negative modulo.
HOUR = "CAST((((CAST(floor(Time / 3600) AS BIGINT)) % 24) + 24) % 24 AS INTEGER)"

# Day number of the window, 1-based.
DAY = "CAST(floor(Time / 86400) + 1 AS INTEGER)"



def is_nan(column: str) -> str:
    """SQL predicate: the value is NaN.

    Written as a text comparison because DuckDB folds ``isnan`` to false on Parquet
    columns whose statistics record no NaN, even when NaN values are present.
    """
    return f"(CAST({column} AS VARCHAR) ILIKE '%nan')"


# Amount with NaN read as NULL.
AMOUNT = f"(CASE WHEN {is_nan('Amount')} THEN NULL ELSE Amount END)"

# Right-closed report bin of Amount; NULL or NaN gives NULL.
AMOUNT_BIN = f"""(CASE WHEN {AMOUNT} IS NULL THEN NULL
    WHEN Amount <= 10 THEN '<10'
    WHEN Amount <= 50 THEN '10 - 50'
    WHEN Amount <= 100 THEN '50 - 100'
    WHEN Amount <= 200 THEN '100 - 200'
    WHEN Amount <= 300 THEN '200 - 300'
    WHEN Amount <= 400 THEN '300 - 400'
    WHEN Amount <= 500 THEN '400 - 500'
    ELSE '>500' END)"""


def present(column: str) -> str:
    """SQL predicate: the value is neither NULL nor NaN."""
    return f"({column} IS NOT NULL AND NOT {is_nan(column)})"


def clean(column: str) -> str:
    """SQL expression: the value with NaN read as NULL."""
    return f"(CASE WHEN {is_nan(column)} THEN NULL ELSE {column} END)"
