"""Models trained on market data. Each is fitted on the full training set using aggregations or MLlib."""
