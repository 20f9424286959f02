"""General DataFrame operators: cleaning, ranking, type-2 history and keyed merges."""
