"""DataFrame transformations parameterized by column names, thresholds and rules."""
