"""DataFrame operators: profiling, statistics, cleaning, encoding, history."""
