"""DataFrame -> DataFrame building blocks.  None of them collects or loops over groups."""
