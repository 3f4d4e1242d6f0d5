"""DataFrame operators: cleaning, summaries, quantiles, layouts, audits, ordering."""
