"""Readers and writers: corpora, request logs, vocabularies, model bundles and prediction sinks."""
