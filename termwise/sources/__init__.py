"""Readers and writers: the corpus folder listing, the stop-word list, the
search request log and the change feed, plus JSON-lines export."""
