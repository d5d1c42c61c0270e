"""DataFrame operators: enrichment, cleaning, searches, summaries, tracks, layers, areas."""
