"""Composed jobs over the product catalogue: cleaning, layer loads, gold and profiling."""
