"""DataFrame -> DataFrame operators: cleaning, shredding, keys, resolution, reports, parsing, model."""
