"""Video comments: loading, embedding, sentiment, topics and trends."""
