"""Windows, running totals and joins that stay parallel under heavy key skew."""
