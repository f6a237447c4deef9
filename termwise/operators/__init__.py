"""DataFrame-to-DataFrame operators: text analysis, corpus statistics,
TF-IDF weighting, retrieval and scoring, change-feed handling, request-log
reports and approximate summaries."""
