"""Raw inputs and the catalog layers that jobs publish to."""
