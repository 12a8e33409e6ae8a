"""Sales reports, log streams, validated file feeds and versioned tables on PySpark."""
