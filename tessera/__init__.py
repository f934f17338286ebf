"""tessera: DataFrame operators and jobs for text ranking, Q&A clustering, survey
summaries, keyed post sets, letter puzzles, k-means, imaging, series scans,
spatial summaries, graph search and a streaming draft monitor, on PySpark."""

__version__ = "0.1.0"
