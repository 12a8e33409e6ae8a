"""Device error reports in CDN access logs: parsing, reports, models and streams."""
