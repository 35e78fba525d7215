"""Market product: daily index bars and a volatility index to trend,
volatility, sector-rotation and forecasting tables."""
