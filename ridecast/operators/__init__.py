"""DataFrame -> DataFrame operators of the ridership and weather pipeline."""
