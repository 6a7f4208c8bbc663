"""Column-level helpers shared by the queries."""
