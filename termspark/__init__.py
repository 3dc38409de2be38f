"""termspark: n-gram corpora and term similarity on Spark.

Loads delivered shards of yearly n-gram counts into nested tables, flags
part-of-speech markers, sanitizes and deduplicates terms, embeds them in
batches with a supplied model, and finds each term's nearest neighbours.
Every step is a DataFrame operator that runs distributed on Spark.
"""

__version__ = "0.1.0"
