"""presswork: a Spark-native warehouse for news-article data.

It reads nested article documents (saved API responses, an archive CSV with
Python-literal fields, positional bulk-load exports), cleans and shreds them
into a star schema of articles, sections, headlines, authors and keywords,
loads new rows incrementally (batch or Structured Streaming), rebuilds the
editorial reports on top and trains an MLlib section classifier.

Everything is expressed with DataFrames so Catalyst and adaptive execution
choose the physical plan.
"""

__version__ = "0.1.0"
