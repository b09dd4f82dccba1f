"""Readers: archived topic tables, live topics, device CSV drops, stored metrics."""
