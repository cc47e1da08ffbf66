"""DataFrame transformations that process all players or matches in a single batch."""
