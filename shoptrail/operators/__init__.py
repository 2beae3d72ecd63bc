"""DataFrame -> DataFrame operators: classification, extraction, ranking and merges."""
