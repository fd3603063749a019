"""Models trained on corpus links: word senses, mentions, entity types, embeddings and link gaps."""
