"""Build and analyse the article link graph."""
