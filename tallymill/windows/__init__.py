"""Window function reports: lag comparisons, running totals, rolling averages and rankings."""
