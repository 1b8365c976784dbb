"""Models of the listings market, fitted with Spark ML or with plain aggregates."""
