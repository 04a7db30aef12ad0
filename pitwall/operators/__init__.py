"""DataFrame -> DataFrame transformations over the cleaned season tables."""
