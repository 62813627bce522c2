"""tessera: batch and streaming analytics on Spark DataFrames.

The library turns raw text, fixed-width weather observations, movie-rating
events and a pipe-separated message feed into typed tables, and computes word
statistics, inverted indexes, temperature and rating summaries, trending
hashtags and running sentiment totals on top of them.

Layout:
    sources    readers that turn raw tables into typed DataFrames, and sinks
    functions  column-expression helpers shared by batch and streaming code
    operators  DataFrame -> DataFrame building blocks, one module per domain
    plans      end-to-end jobs over a folder of tables, each (spark, folder)
    streaming  stream readers, windowed and stateful operators, a replay-safe sink
"""

__version__ = "0.1.0"
