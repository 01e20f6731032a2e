"""Low-cost approximate metrics: mergeable sketches, a stable user panel and confidence intervals."""
