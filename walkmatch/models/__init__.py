"""Models trained on labelled machines and on random walks."""
