"""DataFrame operators: ranking and top-k, column statistics, sampling and
splitting, size-checked joins, set operations and feature encoding."""
