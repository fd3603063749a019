"""DataFrame transformations for pages, articles and links."""
