"""hirelens: job-listing analytics on Spark.

Extracts listings from stored board pages, merges them by key, tags descriptions
against a skills lexicon, parses pay from free text and builds skill, hiring,
co-occurrence and salary marts with data-quality checks. Every operator is a
``DataFrame -> DataFrame`` function planned by Catalyst; the only Python worker
is the HTML text extractor.
"""

__version__ = "0.1.0"
