"""End-to-end batch analyses. Each module offers DataFrame -> DataFrame functions and
job functions ``(spark, data_root) -> DataFrame`` that read the tables under a root."""

from importlib import resources


def reference_sql(name: str) -> str:
    """SQL (DuckDB dialect, over views named after the input tables) that states what the
    job ``name`` returns; used to test the Spark plan against an independent engine."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
