"""End-to-end batch jobs. The ``*_sql`` modules contain their DuckDB reference queries."""
