"""DataFrame transformations. These do not write to warehouse tables."""
