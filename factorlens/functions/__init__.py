"""Column functions: number and date parsing, stamps and screen measures."""
