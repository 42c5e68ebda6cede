"""Daily stock prices on Spark: ingestion, moving averages, trend labels and buy/sell signals."""
