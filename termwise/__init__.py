"""termwise: text indexing and ranked keyword retrieval on Spark.

- ``termwise.sources``    input tables, the corpus folder scan
- ``termwise.functions``  column expressions: tokenizer, stemmer, calendar
- ``termwise.operators``  DataFrame-to-DataFrame building blocks
- ``termwise.plans``      whole jobs over a folder of tables, the saved index
- ``termwise.streaming``  change-feed and request-log streams
"""
