"""Reports on products, supplies, stores and customers. Each returns a DataFrame."""
