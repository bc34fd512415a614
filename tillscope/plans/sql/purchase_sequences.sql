-- The frequent orders of main categories.
-- uses: line_patterns
SELECT array_to_string(items, ',') AS pattern, len(items)::INTEGER AS n_steps, freq FROM line_patterns
