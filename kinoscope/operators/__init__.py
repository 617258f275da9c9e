"""``DataFrame -> DataFrame`` operators of the weekly film run."""
