"""Column builders shared by the table operators."""
