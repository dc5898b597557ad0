"""Column expressions and grouped statistics: text, metrics and quantiles."""
