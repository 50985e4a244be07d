"""Market basket analysis of grocery purchases: frequent itemsets and association rules."""
