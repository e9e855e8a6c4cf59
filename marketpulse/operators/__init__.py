"""``DataFrame -> DataFrame`` operators for market data."""
