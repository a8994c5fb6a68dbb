"""DataFrame operators: deduplication, serving metrics, word statistics, estimates."""
