"""Operators that prepare text for language-model training, from raw captures to shards."""
