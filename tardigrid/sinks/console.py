"""Console sink for query results."""

from threading import Lock

from pyspark.sql import DataFrame

MAX_CONSOLE_ROWS = 1000

# Multiple streaming queries may print concurrently.
_console_lock = Lock()


def print_rows(title: str, rows: DataFrame) -> None:
    """Print up to 1000 rows under a title, without truncating values."""
    with _console_lock:
        print(title)
        rows.show(MAX_CONSOLE_ROWS, truncate=False)
        print(end="", flush=True)
