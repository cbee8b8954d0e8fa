"""DataFrame operators: sample shaping, class balance, metrics and score summaries."""
