"""DataFrame operators: extraction, graph, ranking, quality and estimates."""
