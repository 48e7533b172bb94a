"""Writers that deliver cleaned tables to other systems."""
