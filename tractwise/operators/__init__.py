"""DataFrame-to-DataFrame operators, parameterized by column names, thresholds and seeds."""
