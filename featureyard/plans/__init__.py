"""Business logic for each domain, as DataFrame transformations. Nothing here publishes data."""
