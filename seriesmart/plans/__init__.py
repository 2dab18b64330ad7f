"""End-to-end jobs over the raw tables under one folder.

Every job takes ``(spark, base_dir)``, where ``base_dir`` holds one ``<table>.parquet`` per raw
table, and returns a DataFrame. Jobs whose purpose is to store a layer write it first and
return the stored table read back. The ``.sql`` files beside each module state, in DuckDB's
dialect, what the job of the same name returns; the test suite compares the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in (_HERE / "sql").glob("*.sql"))
