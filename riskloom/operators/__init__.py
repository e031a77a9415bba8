"""Domain-agnostic DataFrame operators for profiling, cleaning, encoding, joining, aggregating and sampling."""
