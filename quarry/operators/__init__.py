"""DataFrame operators: relational, ordered, graph, features, statistics, models."""
