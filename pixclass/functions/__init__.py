"""Column expressions shared by the jobs: number parsing, draws, running totals."""
