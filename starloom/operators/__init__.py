"""Schema-agnostic DataFrame operators for dimensional warehouses, parameterized by column name."""
