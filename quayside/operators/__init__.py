"""``DataFrame -> DataFrame`` transformations for batch and streaming input."""
