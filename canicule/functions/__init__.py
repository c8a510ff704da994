"""Column expressions shared by the operators: strict reading of text cells,
great-circle distance, and shipping Python code to the executors."""
