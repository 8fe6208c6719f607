"""annolytics: text annotation and tabular learning as Spark DataFrame jobs.

The package turns tables of raw text into sentences, tokens, normalized words,
word vectors, spelling corrections and extracted entities, and it profiles,
cleans, encodes and classifies structured records.  Every job is expressed with
the DataFrame API so Catalyst plans it and the work scales with the cluster.

Layout:
    functions/   column expressions and regular-expression patterns
    sources/     table, CSV, tagged-corpus and Parquet readers and writers
    operators/   reusable DataFrame -> DataFrame stages
    plans/       end-to-end jobs over the input tables
    streaming/   Structured Streaming versions of the ingest and annotate jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
