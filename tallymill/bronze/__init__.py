"""The bronze layer: raw ingested data stored in versioned tables."""
