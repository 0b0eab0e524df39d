"""Near-duplicate detection using the weighted Jaccard similarity of word shingles."""
