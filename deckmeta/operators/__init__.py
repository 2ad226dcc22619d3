"""DataFrame transformations that stage documents and derive the warehouse tables."""
