"""DataFrame-in, DataFrame-out operators over case records."""
