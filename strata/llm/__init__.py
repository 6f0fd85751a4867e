"""Training-data operators over text corpora: cleaning, deduplication and tokenisation."""
