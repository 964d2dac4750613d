"""Query plan helpers that preserve parallelism under data skew."""
