"""corpuslab: Spark DataFrame jobs for mining web-archive crawls and news corpora.

The package turns capture indexes and archive records into page records,
strips boilerplate, counts words, tags and senses, fits TF-IDF + latent
semantic analysis, clusters documents and exports clusters as story files.

Layout:
    sources/    readers and writers (tables, capture index, JSON lines, stories)
    functions/  column-level building blocks (tokenizer, stemming, HTML helpers)
    operators/  DataFrame-in, DataFrame-out transformations
    plans/      named jobs taking ``(spark, data_dir)`` and returning a DataFrame
    streaming/  Structured Streaming versions of the ingestion and counting jobs
"""

__version__ = "0.1.0"
