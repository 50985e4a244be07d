"""Job postings and employee survey responses: cleaning, matching and hypothesis tests."""
