"""DataFrame-to-DataFrame steps: daily series, runs, heatwaves, climate
statistics, data-quality checks, station metadata and geography, batch
requests and learned models."""
