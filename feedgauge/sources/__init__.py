"""Input schemas, and readers that conform files, databases and raw lines to them."""
