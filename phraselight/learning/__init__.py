"""Models trained on the words and phrases of a corpus."""
