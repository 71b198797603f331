"""Reusable DataFrame operators: delivery dedup, player rows, rates, spreads,
ordered career windows, top-k, binning and exact quantiles."""
