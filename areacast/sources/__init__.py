"""Reading and writing: the given tables, landed batches, JSON responses, JDBC."""
