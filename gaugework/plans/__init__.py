"""Jobs: each reads the stored tables of a data folder, runs operators and returns a DataFrame."""
