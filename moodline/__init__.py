"""moodline: text sentiment classification as Spark DataFrame jobs.

The package validates, cleans and tokenises text tables, trains linear
classifiers on labelled corpora, scores tables and streams with a label and
per-class probabilities, and evaluates predictions with accuracy and
macro-F1.  Every operator takes DataFrames and returns DataFrames, so the
work is planned by Catalyst and runs wherever the Spark session runs.

Subpackages:
  sources    reading corpora, request logs, model bundles and vocabularies
  functions  column expressions (tokens, softmax, argmax, trimming, display)
  operators  DataFrame-to-DataFrame building blocks (scoring, encoding,
             metrics, training, ranking)
  plans      end-to-end jobs over a folder of tables
  streaming  the prediction service as a Structured Streaming job
"""

__version__ = "0.1.0"
