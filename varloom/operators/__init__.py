"""DataFrame-to-DataFrame transformations. File I/O is handled by `varloom.sources`."""
