"""DataFrame transformations and model fitting, independent of where the data is stored."""
