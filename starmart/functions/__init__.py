"""Column expressions shared by the operators: exact money arithmetic and calendar parts."""
