"""Drug reviews: word statistics, search, sentiment analysis and classification."""
