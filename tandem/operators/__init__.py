"""DataFrame operators: itemsets, rules, sampling, text similarity and graph clustering."""
