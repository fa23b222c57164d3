"""Reports on a transaction table. Each returns tidy data for plotting or analysis."""
