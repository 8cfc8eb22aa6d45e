"""Column functions: numeric coercion, time parsing, series names and calendar parts."""
