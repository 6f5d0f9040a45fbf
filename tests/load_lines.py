"""Lines tables for tests, from made-up files."""


def lines_frame(spark, files: dict[str, list[str]], arrived: dict[str, str] | None = None):
    """A lines DataFrame from ``{file_path: [line, ...]}``."""
    from datetime import datetime

    rows = []
    for path, lines in files.items():
        when = datetime.fromisoformat((arrived or {}).get(path, "2024-01-01 00:00:00"))
        for i, raw in enumerate(lines, start=1):
            rows.append((path, i, raw, when))
    return spark.createDataFrame(rows, "file_path string, line_no int, raw string, arrived_at timestamp_ntz")
