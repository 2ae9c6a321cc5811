"""Models fitted to the stock history: forecasts, risks, segments and effects."""
