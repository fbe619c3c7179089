"""Reports that explain the scorecard and suggest fixes. Each takes DataFrames and returns one."""
