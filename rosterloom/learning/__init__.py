"""Ranking, similarity and predictive models over site text, used to prioritize limited model calls."""
