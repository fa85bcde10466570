"""Generic DataFrame operators: cleaning, dimensions, joins, quality checks
and profiling. None of them knows a transit column name."""
