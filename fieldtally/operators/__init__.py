"""DataFrame transformations that neither read source data nor modify stored tables."""
