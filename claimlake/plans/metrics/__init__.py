"""Worker metrics: rates, ratios, quantiles, health, alerts and scraped metrics pages."""
