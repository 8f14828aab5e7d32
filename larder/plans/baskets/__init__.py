"""Market-basket analysis: product co-occurrence, association rules and recommendations."""
