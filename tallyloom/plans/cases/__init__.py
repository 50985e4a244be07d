"""Disease case counts: daily series, hotspots, diagnostics and forecasts."""
